"""Language identification with a byte-level convolutional network trained on labelled documents."""

from collections.abc import Collection
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.llm.arrays import map_column_slices
from threadtrail.llm.byte_cnn import ByteNetwork
from threadtrail.llm.corpus import valid_utf8_text
from threadtrail.llm.familiarity import FamiliarityThresholds
from threadtrail.llm.training import build_labelled_sample

UNDETERMINED = "und"


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


class LanguageModel(NamedTuple):
    """A language classifier: the sorted training `languages` and the network (None if there are none).

    If the familiarity thresholds `bars` are set, text in an unknown language gets ``und`` with score 0.
    """

    languages: list[str]
    network: ByteNetwork | None
    bars: FamiliarityThresholds | None = None

    def _predict(self, texts: pa.Array) -> pa.Array:
        probabilities = self.network.probabilities(texts)
        classes = probabilities.argmax(axis=1)
        scores = probabilities.max(axis=1)
        labels = pa.array(self.languages).take(classes)
        if self.bars:
            is_known = self.bars.passes(texts, classes)
            labels = pc.if_else(is_known, labels, UNDETERMINED)
            scores = scores * is_known
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    def prediction(self) -> tuple[Column, Column]:
        """Return columns for a document's predicted language and its probability."""
        if not self.languages:
            return F.lit(UNDETERMINED), F.lit(0.0)
        predicted = map_column_slices(
            valid_utf8_text(),
            "struct<language: string, score: double>",
            lambda: self._predict,
        )
        language = F.when(_has_letter(), predicted["language"]).otherwise(UNDETERMINED)
        return language, F.when(_has_letter(), predicted["score"]).otherwise(0.0)


def fit_language_model(
    labelled_docs: DataFrame,
    label_col: str = "lang",
    max_sample_bytes: int = 8 << 20,
    n_filters: int = 16,
    n_steps: int = 600,
    reject_untaught: bool = False,
) -> LanguageModel:
    """Train a language classifier on the documents that have a label and at least one letter.

    Args:
        labelled_docs: The training documents.
        label_col: The column containing the language label.
        max_sample_bytes: The maximum size of the training sample, which is divided equally among
            the languages.
        n_filters: The number of filters per width. For dozens of languages, increase it along with
            `max_sample_bytes` and `n_steps`.
        n_steps: The number of training batches.
        reject_untaught: Whether to label an unknown language ``und`` instead of the closest known one.
    """
    sample = build_labelled_sample(
        labelled_docs.filter(_has_letter()), label_col, max_sample_bytes
    )
    if not sample.labels:
        return LanguageModel([], None)
    network = ByteNetwork(len(sample.labels), n_filters)
    thresholds = FamiliarityThresholds(sample) if reject_untaught else None
    return LanguageModel(
        sample.labels, network.fit(sample.texts, sample.classes, n_steps), thresholds
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, overwriting any existing columns with those names.

    Scores are averaged over all windows, so a text that is half in one language scores about 0.5. Ties
    go to the language that sorts first. A text that is null or has no letters gets ``und`` with score 0,
    as does every text if the model had no training data. Only the text column is read and each row is
    classified independently, so null ids and duplicate rows are preserved.
    """
    language, score = model.prediction()
    return docs.withColumns({"lang_pred": language, "score": score})


def keep_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Filter to rows predicted as one of `languages` (default: any known) with at least `min_score`.

    Texts without letters are always dropped. If the model had no training data, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    language, score = model.prediction()
    allowed_languages = model.languages if languages is None else list(languages)
    return docs.filter(
        _has_letter() & language.isin(allowed_languages) & (score >= min_score)
    )
