"""Document quality rules: configurable thresholds compiled into a single projection of built-in functions.

The metrics follow Rae et al., "Scaling language models" (2021), appendix A.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.functions.binding import let
from threadtrail.llm.corpus import (
    ASCII_WHITESPACE,
    temp_column_name,
    valid_utf8_text,
    split_words,
)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
SYMBOL = "[#*$%&|<>]"

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    *"the be to of and that have with a in is it for was are as by this on from at".split(),
    *"der die das und ist nicht mit von den zu ein eine auf für sich im des dem als".split(),
    *"le la les de et un une du est que qui dans pour sur au avec pas en".split(),
    *"el los las y una por para con se del no es lo su al".split(),
)


class Rule(NamedTuple):
    """Thresholds for one metric, applied to texts with at least `from_words` words."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None
    from_words: int = 0


RULES = (
    Rule("n_words", minimum=MIN_WORDS, maximum=1_000_000),
    Rule("mean_word_length", minimum=3, maximum=12, from_words=20),
    Rule("symbols_per_word", maximum=0.2),
    Rule("capitals_per_character", maximum=0.5),
    Rule("stop_words_per_word", minimum=0.02, from_words=50),
    Rule("duplicates_per_line", maximum=0.5),
    Rule("bullets_per_line", maximum=0.9),
    Rule("ellipses_per_line", maximum=0.3),
)

# Maps each metric to its (numerator, denominator) counts.
METRICS = {
    "n_words": ("n_words", None),
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capitals_per_character": ("n_capitals", "word_chars"),
    "stop_words_per_word": ("n_stop_words", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicates_per_line": ("n_dup_lines", "n_lines"),
    "bullets_per_line": ("n_bullet_lines", "n_lines"),
    "ellipses_per_line": ("n_ellipsis_lines", "n_lines"),
}
REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _windows(words: Column) -> Column:
    def window_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    return F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window_at)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the start positions of repeated windows, sorting to avoid pairwise comparisons on long texts."""
    indexed = F.transform(
        windows, lambda text, start: F.struct(text.alias("text"), start.alias("start"))
    )

    def keep_duplicates(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_windows, index + offset)["text"] for offset in (-1, 1)
            )
            return (window["text"] == prev_text) | (window["text"] == next_text)

        return F.filter(sorted_windows, is_duplicate)

    return F.sort_array(let(F.sort_array(indexed), keep_duplicates)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(F.lit(WINDOW_WORDS), start - F.get(starts, index - 1))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _count_repeated_words(words: Column) -> Column:
    def count_repeats(windows: Column) -> Column:
        all_unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(all_unique, 0).otherwise(
            let(_repeated_window_starts(windows), _count_covered_words)
        )

    return F.when(
        F.size(words) > WINDOW_WORDS, let(_windows(words), count_repeats)
    ).otherwise(0)


def _text_stats(text: Column, stop_words: Sequence[str]) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, predicate))

    def trim(line: Column) -> Column:
        return F.btrim(line, F.lit(ASCII_WHITESPACE))

    stop_word_variants = sorted(
        {
            case(word)
            for word in stop_words
            for case in (str.lower, str.title, str.upper)
        }
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": count_if(words, lambda word: word.isin(stop_word_variants)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_if(
                lines, lambda line: F.left(trim(line), F.lit(1)).isin(*"-*•")
            ),
            "n_ellipsis_lines": count_if(
                lines,
                lambda line: trim(line).endswith("...") | trim(line).endswith("…"),
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: trim(line) != "")
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    if rule.measure not in METRICS:
        raise ValueError(
            f"unknown measure {rule.measure!r}; choose from {', '.join(METRICS)}"
        )
    numerator, denominator = METRICS[rule.measure]
    value = (
        F.try_divide(counts[numerator], counts[denominator])
        if denominator
        else counts[numerator]
    )
    is_out_of_range = (value < F.lit(rule.minimum)) | (value > F.lit(rule.maximum))
    return (counts["n_words"] >= rule.from_words) & is_out_of_range


def _build_report(counts: Column, rules: Sequence[Rule]) -> Column:
    n_words = counts["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    violations = F.array(
        *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
    )
    failed_rules = F.array_compact(violations.cast("array<string>"))
    return F.struct(
        *(counts[name].alias(name) for name in REPORTED_COUNTS),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics and quality check results to each document, without a shuffle or Python UDFs.

    Words are split on ASCII whitespace and lines on line feeds. Blank lines are ignored. Stop words
    are matched in lower, title and upper case. The following columns are added, replacing any existing
    columns with the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: the number of lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by five-word windows that occur more than once.
    - ``base_failed``: the text has under 10 words or over 20% repeated words, regardless of `rules`.
    - ``kept``: the text passes the base check and all `rules`.
    - ``failed_rules``: the names of the metrics that are out of range.

    Thresholds are inclusive, and a ratio with a zero denominator passes. Null text is treated as
    empty and fails. Rows are evaluated independently, so null ids and duplicate rows are preserved.
    """
    report_col = temp_column_name("report")
    counts = let(valid_utf8_text(), lambda text: _text_stats(text, stop_words))
    evaluated = docs.withColumn(
        report_col, let(counts, lambda stats: _build_report(stats, rules))
    )
    field_names = evaluated.schema[report_col].dataType.names
    return evaluated.withColumns(
        {name: F.col(report_col)[name] for name in field_names}
    ).drop(report_col)
