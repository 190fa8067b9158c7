"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted
from threadtrail.llm.pii import (
    Policy,
    compute_disclosure_scores,
    entity_mentions,
    sanitise,
)
from threadtrail.llm.pii_patterns import pattern_spans


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(value):
        weighted = (
            d * 2 if position % 2 else d
            for position, d in enumerate(reversed(extract_digits(value)))
        )
        return sum(d - 9 if d > 9 else d for d in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


FRAGMENTS = [
    *"a@.+-( é07",
    "a@b.c",
    "1.2",
    ".256",
    ".0025",
    "0000",
    "4111 ",
    "+1 ",
    "4111111111111111",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_spans(text)


def test_long_digit_runs_are_scanned_once():
    digit_run = "9" * 300_000
    assert pattern_spans(f"{digit_run} {digit_run}.1.1.1 @ x@y.z") == [
        ("email", 600_010, 600_015)
    ]


def test_masks_entities_and_leaves_other_rows_unchanged(spark):
    masked_by_text = {
        "😀 ann@example.org, 10.0.0.1 or 10.0.0.256": "😀 [EMAIL], [IP] or 10.0.0.256",
        "pay 4111-1111-1111-1111 not 4111111111111112": "pay [CARD] not 4111111111111112",
        "ring +1 (555) 010-0199!": "ring [PHONE]!",
        "both +4222222222222 here": "both [PHONE] here",
    }
    result = sanitise(
        documents(spark, [*EDGE_CASE_ROWS, *enumerate(masked_by_text)])
    ).collect()
    expected = [
        (*row, "extra")
        for row in [*EDGE_CASE_ROWS, *enumerate(masked_by_text.values())]
    ]
    assert_same_rows([(row.doc_id, row.text, row.terms) for row in result], expected)
    spans = {row.doc_id: row.spans for row in result}
    assert spans[0] == [("email", 2, 17), ("ip", 19, 27)]
    assert spans[3] == [("phone", 5, 19), ("card", 6, 19)]
    assert spans[900] == spans[905] == []


def make_entity_corpus(entity: str) -> list[tuple]:
    """Build rows where two terms occur only in the four with `entity`. Others share the first term's prefix."""
    entity_rows = [
        (n, f"note{n} the Harpist of Zzyzx is {entity} and harpist") for n in range(4)
    ]
    background_rows = [
        (n, f"the harbour of {generate_text(n, 5)} is far and") for n in range(10, 60)
    ]
    duplicate_rows = [(n, "the rarity of bob@example.org") for n in range(70, 80)]
    return entity_rows + background_rows + duplicate_rows


def test_disclosing_terms_are_generalised_or_removed(spark, as_if_large):
    rows = make_entity_corpus("ann@example.org")
    result = {row.doc_id: row for row in sanitise(documents(spark, rows)).collect()}
    assert result[1].text == "note1 the har* of [REMOVED] is [EMAIL] and har*"
    assert [span.kind for span in result[1].spans] == [
        "generalised",
        "removed",
        "email",
        "generalised",
    ]
    assert result[70].text == "the rarity of [EMAIL]"
    assert all(result[doc_id].text == text for doc_id, text in rows if "@" not in text)


def test_policy_accepts_custom_names_and_taxonomy(spark):
    policy = Policy(
        names=("Ann Lee",), generalise={"harpist": "thing", "harbour": "thing"}.get
    )
    result = dict(
        collect_sorted(
            sanitise(documents(spark, make_entity_corpus("ANN LEE")), policy),
            "doc_id",
            "text",
        )
    )
    assert result[2] == "note2 the thing* of [REMOVED] is [NAME] and thing*"


def test_disclosure_is_mutual_information_over_information_content(spark):
    docs = documents(spark, make_entity_corpus("ann@example.org"))
    policy = Policy()
    score_by_term = dict(
        collect_sorted(
            compute_disclosure_scores(docs, entity_mentions(docs, policy), policy),
            "term",
            "disclosure",
        )
    )
    assert score_by_term["zzyzx"] == pytest.approx(1)
    assert score_by_term["the"] == pytest.approx(0)
    assert score_by_term["har*"] == pytest.approx(math.log(64 / 54) / math.log(64 / 4))
    assert "rarity" not in score_by_term


@pytest.mark.parametrize("n_near", [0, 3])
def test_disclosure_uses_document_level_cooccurrence(spark, as_if_large, n_near):
    fillers = [
        (
            generate_text(n, 4)
            if n < n_near
            else f"{generate_text(n, 300)} {generate_text(0, 20)}"
        )
        for n in range(12)
    ]
    entity_rows = [
        (n, f"Zzyzx {filler} ann@example.org") for n, filler in enumerate(fillers)
    ]
    background_rows = [(100 + n, filler) for n, filler in enumerate(fillers * 5)]
    docs = documents(spark, entity_rows + background_rows)
    policy = Policy()
    scores_df = compute_disclosure_scores(
        docs, entity_mentions(docs, policy), policy
    ).filter("term = 'zzyzx'")
    assert collect_sorted(scores_df, "n_both", "n_term", "disclosure") == [
        (12, 12, pytest.approx(1))
    ]
    expected = [(n, f"[REMOVED] {filler} [EMAIL]") for n, filler in enumerate(fillers)]
    assert_same_rows(
        collect_sorted(sanitise(docs), "doc_id", "text"), expected + background_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
