"""Convergence utilities shared by the iteratively fitted models."""

import warnings

# Fitting normally stops at convergence. This limit only guards against a fit that never converges.
MAX_ITERATIONS = 1000


class NotConverged(UserWarning):
    """Warning issued when a fit stops at its iteration limit."""


def warn_if_not_converged(n_iterations: int, max_iterations: int) -> None:
    if n_iterations >= max_iterations:
        warnings.warn(
            f"the fit had not converged after {max_iterations} iterations",
            NotConverged,
            3,
        )
