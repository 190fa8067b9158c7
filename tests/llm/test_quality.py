import random
import re
from collections import Counter

import duckdb
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, physical_plan, generate_text
from tests.support import assert_same_rows, collect_sorted
from threadtrail.llm import queries
from threadtrail.llm.quality import REPORTED_COUNTS, Rule, evaluate_quality


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    base_failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_quality_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "#é\t", "\n", "\r\n", "a\n"]
    rows = (
        EDGE_CASE_ROWS
        + [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
        + [(200, "a " * 6)]
    )
    quality_df = evaluate_quality(documents(spark, rows))
    expected = [
        (doc_id, *reference_quality_metrics(text), "extra") for doc_id, text in rows
    ]
    assert_same_rows(
        collect_sorted(quality_df, "doc_id", *REPORTED_COUNTS, "base_failed", "`a.b`"),
        expected,
    )


def test_each_rule_rejects_violating_text(spark):
    lines = [f"the {generate_text(seed, 12)}" for seed in range(6)]
    texts_by_failed_rules = {
        (): "\n".join(lines),
        ("symbols_per_word",): "\n".join(f"{line}###" for line in lines),
        ("capitals_per_character",): "\n".join(lines).upper(),
        ("stop_words_per_word",): generate_text(0, 80, "cc"),
        ("mean_word_length",): " ".join(
            f"{word}{'x' * 20}" for word in generate_text(0, 30).split()
        ),
        ("duplicates_per_line",): "\nmenu\nmenu\n".join(lines),
        ("bullets_per_line",): "\n".join(f" - {line}" for line in lines),
        ("ellipses_per_line",): "\n".join(f"{line}... " for line in lines),
    }
    quality_df = evaluate_quality(
        documents(spark, enumerate(texts_by_failed_rules.values()))
    )
    expected = [
        (doc_id, list(failed_rules), not failed_rules)
        for doc_id, failed_rules in enumerate(texts_by_failed_rules)
    ]
    assert collect_sorted(quality_df, "doc_id", "failed_rules", "kept") == expected


def test_custom_rules_replace_defaults_but_keep_base_checks(spark):
    docs_df = documents(
        spark, [(1, generate_text(1, 20)), (2, generate_text(2, 21)), (3, "too short")]
    )
    quality_df = evaluate_quality(docs_df, [Rule("words_per_line", maximum=20)])
    assert collect_sorted(quality_df, "doc_id", "kept") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert collect_sorted(evaluate_quality(docs_df, []).filter("kept"), "doc_id") == [
        (1,),
        (2,),
    ]
    with pytest.raises(ValueError, match="unknown measure"):
        evaluate_quality(docs_df, [Rule("beauty", minimum=1)])


def test_empty_input_produces_empty_output(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_plan_has_no_shuffle_explode_or_python_udf(spark, data_root):
    plan = physical_plan(
        evaluate_quality(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert not re.search("Exchange|Generate|Python", plan)


def test_quality_verdicts_match_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_root}/sf0.001/documents.parquet'"
    )
    result_df = queries.quality_verdicts(spark, f"{data_root}/sf0.001")
    assert_same_rows(
        result_df.collect(), connection.sql(queries.QUALITY_VERDICTS_SQL).fetchall()
    )
