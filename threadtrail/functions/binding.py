"""Let bindings for reusing a value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row no matter how often it is referenced.

    An expression referenced inside a lambda is re-evaluated for every element, and the optimizer
    can inline a column's expression into a lambda.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
