import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import make_df, collect_sorted
from threadtrail.llm import queries
from threadtrail.llm.byte_cnn import ByteNetwork, split_into_windows
from threadtrail.llm.corpus import is_held_out
from threadtrail.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from threadtrail.llm.toxicity import fit_toxicity_model, score_toxicity
from threadtrail.llm.training import build_labelled_sample

# Synthetic placeholders for insults.
INSULTS = ["grobnix", "zwibbler", "quaffdunce"]
LABELS = "doc_id long, toxic int"


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 10), "rare" if n % 50 == 0 else "usual")
        for n in range(1000)
    ]
    rows += [(0, "again", "rare")] * 20 + [
        (1, generate_text(1, 9000), "usual"),
        (2, "no label", None),
    ]
    docs = make_df(spark, rows, "doc_id long, text string, kind string")
    sample, repartitioned_sample = (
        build_labelled_sample(docs.repartition(n), "kind", 10_000) for n in (1, 3)
    )
    assert (
        sample.labels == ["rare", "usual"]
        and sample.texts == repartitioned_sample.texts
    )
    assert sum(len(text) for text in sample.texts.to_pylist()) <= 10_000
    assert np.bincount(sample.classes)[0] == 21 and np.bincount(sample.classes)[1] > 25


def test_network_gradients_match_finite_differences():
    network = ByteNetwork(n_classes=3, n_filters=4)
    network.filters = [kernel.astype(float) for kernel in network.filters]
    windows, _ = split_into_windows(
        pa.array([generate_text(0, 6, language) for language in SYLLABLES])
    )

    def compute_loss():
        return -np.log(network.window_probabilities(windows).diagonal()).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, np.arange(3))
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), param.shape)
        base_loss = compute_loss()
        param[index] += 1e-4
        assert (compute_loss() - base_loss) / 1e-4 == pytest.approx(
            gradient[index], rel=0.02
        )
        param[index] -= 1e-4


def test_language_identification_uses_full_text(spark):
    train_rows = [
        (n, generate_text(n, 30, language), language)
        for n in range(40)
        for language in SYLLABLES
    ]
    train_rows += [(0, None, "dd"), (0, "123", "dd"), (0, "word", None)]
    model = fit_language_model(
        make_df(spark, train_rows, "doc_id long, text string, lang string"), n_steps=150
    )
    mixed_text = f"{generate_text(1, 100, 'aa')} {generate_text(1, 150, 'bb')}"
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, generate_text(99, 4, "cc").upper()),
            (2, mixed_text),
            (3, "12 + 3"),
        ],
    )
    result = collect_sorted(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    predictions = {doc_id: (language, score) for doc_id, language, score in result}

    assert model.languages == list(SYLLABLES) and len(result) == len(EDGE_CASE_ROWS) + 3
    assert [predictions[doc_id][0] for doc_id in (1, 2, 905, 906)] == [
        "cc",
        "bb",
        "aa",
        "aa",
    ]
    assert 0.55 < predictions[2][1] < 0.85 and predictions[905][1] > 0.95
    assert {predictions[doc_id] for doc_id in (3, 900, 901, 902)} == {("und", 0.0)}
    filtered_df = keep_identified(
        docs.filter("doc_id BETWEEN 1 AND 902"), model, 0.9, ["bb", "cc"]
    )
    assert collect_sorted(filtered_df, "doc_id", "score") == [(1, "extra")]


def test_language_model_without_training_data_predicts_undetermined(spark):
    model = fit_language_model(
        make_df(spark, [], "doc_id long, text string, lang string")
    )
    docs = documents(spark, [(1, "word"), (2, None)])
    assert (
        collect_sorted(identify_languages(docs, model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted(keep_identified(docs, model), "doc_id") == [(1,)]


def test_toxicity_model_flags_unseen_misspellings(spark):
    train_rows = [
        (n, f"{generate_text(n, 30)} {INSULTS[n % 3] if n < 30 else ''}")
        for n in range(200)
    ]
    labels = make_df(
        spark,
        [(n, int(n < 30)) for n in range(200)] + [(900, 0), (905, None), (999, 1)],
        LABELS,
    )
    model = fit_toxicity_model(documents(spark, train_rows + EDGE_CASE_ROWS), labels)
    suffixes = [
        "GROBNIX!",
        "grobnixx zwibler",
        "zw1bbler kwaffdunce",
        "harmless novelty",
    ]
    test_rows = [
        (n, f"{generate_text(500 + n, 25)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    scored_df = score_toxicity(documents(spark, test_rows + EDGE_CASE_ROWS), model)
    result = collect_sorted(scored_df, "doc_id", "predicted", "score")
    assert [doc_id for doc_id, predicted, _ in result if predicted] == [0, 1, 2]
    assert len(result) == len(test_rows + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for *_, score in result
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 1)]
)
def test_toxicity_model_handles_degenerate_training_data(spark, labels, expected):
    docs = documents(spark, [(1, ""), (2, None)])
    model = fit_toxicity_model(docs, make_df(spark, labels, LABELS))
    assert collect_sorted(score_toxicity(docs, model), "predicted") == [(expected,)] * 2


def test_queries_predict_held_out_rows_without_label_leakage(
    spark, data_root, tmp_path
):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet")
        for t in ("documents", "labels")
    )
    wrong_language = F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    wrong_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    docs.withColumn("lang", wrong_language).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.withColumn("toxic", wrong_label).write.parquet(f"{tmp_path}/labels.parquet")

    def compute_accuracy(result_df, truth_df, is_correct):
        return (
            result_df.filter("held_out")
            .join(truth_df, "doc_id")
            .agg(F.avg(is_correct.cast("int")))
            .first()[0]
        )

    languages_df = queries.document_languages(spark, str(tmp_path))
    assert (
        compute_accuracy(languages_df, docs, F.col("lang_pred") == F.col("lang")) > 0.98
    )
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    assert collect_sorted(scores_df) == collect_sorted(
        queries.toxicity_scores(spark, f"{data_root}/sf0.01")
    )
    assert (
        compute_accuracy(scores_df, labels, F.col("predicted") == F.col("toxic")) > 0.96
    )
