"""Mask personally identifiable information (PII) and the terms that could be used to infer it.

Protected *entities* are detected with regex patterns and a caller-supplied list of names. Masking an
entity isn't enough if a co-occurring term rarely appears without it. The information that a term t
discloses about an entity e is their pointwise mutual information over the corpus,
log p(e, t) / (p(e) p(t)). It equals the entity's information content, -log p(e), when the term identifies
the entity. A term that discloses too large a fraction of that is generalised, or removed if its
generalised form also discloses too much
(Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", 2016).
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrail.llm.arrays import map_slices
from threadtrail.llm.corpus import (
    document_key,
    temp_column_name,
    valid_utf8_text,
    join_by_document_key,
)
from threadtrail.llm.pii_patterns import (
    DETECTORS,
    PREFILTER_PATTERN,
    Span,
    extract_digits,
    pattern_spans,
)
from threadtrail.operators.membership import KeyFilter
from threadtrail.operators.skew import filter_by_keys, salted_join
from threadtrail.scratch import release_materialized, materialize

NAME = "name"
GENERALISED = "generalised"
REMOVED = "removed"
KINDS = (*DETECTORS, NAME, GENERALISED, REMOVED)
TERM = re.compile(r"\w+")
# Suffix that marks a generalised form in term counts and sanitised text. No term contains it.
WILDCARD = "*"

_STRINGS = pa.list_(pa.utf8())
_MENTION = pa.struct(
    {"row": "int64", "entities": _STRINGS, "wording": "int64", "terms": _STRINGS}
)
_COUNTS = pa.schema({"term": pa.string(), "n": pa.int64()})
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT = pa.struct({"spans": pa.list_(_SPAN), "text": pa.string()})
_RESULT_DDL = (
    "struct<spans: array<struct<kind: string, start: int, end: int>>, text: string>"
)


def truncate(term: str) -> str | None:
    """Generalise a word or number to its first three characters, as is usual for postal codes."""
    return term[:3] if len(term) > 3 else None


@dataclass(frozen=True)
class Policy:
    """Configuration for which entities to protect and how strictly.

    Attributes:
        max_disclosure: The maximum fraction of an entity's information that a term may disclose.
        min_contexts: The minimum number of differently worded documents in which a term must co-occur with
            an entity to be scored. Otherwise every rare word in a text with a one-off address would be flagged.
        names: Additional entities, matched case-insensitively as whole words.
        generalise: Maps a lowercase term to a broader form, or None. For a taxonomy, pass its ``get``.
    """

    max_disclosure: float = 0.9
    min_contexts: int = 3
    names: tuple[str, ...] = ()
    generalise: Callable[[str], str | None] = truncate

    @cached_property
    def _name_pattern(self) -> re.Pattern:
        longest_first = sorted(self.names, key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, longest_first))})(?!\w)",
            re.IGNORECASE,
        )

    def entity_spans(self, text: str) -> list[Span]:
        name_matches = self._name_pattern.finditer(text) if self.names else ()
        return pattern_spans(text) + [
            Span(NAME, *match.span()) for match in name_matches if match[0]
        ]

    def general_form(self, term: str) -> str | None:
        generalised = self.generalise(term)
        return generalised + WILDCARD if generalised else None

    def terms_of(self, text: str) -> set[str]:
        """Return the distinct terms in the full text, along with their generalised forms."""
        terms = set(map(str.lower, set(TERM.findall(text))))
        return terms.union(
            form + WILDCARD for form in set(map(self.generalise, terms)) if form
        )

    def suspect_text(self) -> Column:
        """Return the text if it may contain an entity, else empty, to avoid serializing most texts to Python."""
        is_candidate = (
            F.lit(True) if self.names else F.col("text").rlike(PREFILTER_PATTERN)
        )
        return F.when(is_candidate, valid_utf8_text()).otherwise("")


def _terms_outside(text: str, spans: list[Span]) -> list[re.Match]:
    span_mask = bytearray(len(text))
    for _, start, end in spans:
        span_mask[start:end] = b"\1" * (end - start)
    return [
        match for match in TERM.finditer(text) if span_mask.find(1, *match.span()) < 0
    ]


def _extract_mention(
    text: str, spans: list[Span], policy: Policy
) -> tuple[list[str], int, list[str]]:
    """Return a text's entities, wording checksum and terms. Format variants are normalised to one entity."""
    entities = set()
    for kind, start, end in spans:
        value = (
            extract_digits(text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        entities.add(f"{kind}:{value}")
    wording = " ".join(match[0] for match in _terms_outside(text, spans)).lower()
    return sorted(entities), zlib.crc32(wording.encode()), list(policy.terms_of(text))


def entity_mentions(docs: DataFrame, policy: Policy) -> DataFrame:
    """For each row with ``entities``, return its ``terms`` and a ``wording`` checksum of its non-entity text."""
    texts = docs.select(
        document_key().alias("document"), policy.suspect_text().alias("text")
    )

    def find_mentions(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = (
            (row_index, *_extract_mention(text, spans, policy))
            for row_index, text in enumerate(batch["text"].to_pylist())
            if text and (spans := policy.entity_spans(text))
        )
        mentions = pa.RecordBatch.from_struct_array(pa.array(records, _MENTION))
        return mentions.set_column(
            0, "document", batch["document"].take(mentions["row"])
        )

    key_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, entities array<string>, wording long, terms array<string>"
    return map_slices(texts, schema, lambda: find_mentions)


def _entity_term_pairs(mentions: DataFrame, target_entities: DataFrame) -> DataFrame:
    """Pair each ``term`` in a row with each ``entity`` in that row that may be in `target_entities`."""
    by_entity = mentions.select(
        "document", "wording", "terms", F.explode("entities").alias("entity")
    )
    by_entity = by_entity.filter(KeyFilter(target_entities, "entity").passes("entity"))
    return by_entity.select(
        "document", "wording", "entity", F.explode("terms").alias("term")
    )


def _term_counts(docs: DataFrame, term_filter: KeyFilter, policy: Policy) -> DataFrame:
    """Compute the document frequency of each ``term`` passing the filter, pre-aggregating before the shuffle."""

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = Counter()
        for text in batch["text"]:
            counts.update(policy.terms_of(text.as_py()))
        return pa.record_batch([list(counts), list(counts.values())], _COUNTS)

    partial = map_slices(
        docs.select(valid_utf8_text().alias("text")),
        "term string, n long",
        lambda: count_terms,
    )
    return (
        partial.filter(term_filter.passes("term"))
        .groupBy("term")
        .agg(F.sum("n").alias("n_term"))
    )


def compute_disclosure_scores(
    docs: DataFrame, mentions: DataFrame, policy: Policy
) -> DataFrame:
    """Compute a ``disclosure`` score for each ``entity`` and ``term`` pair that meets the minimum support.

    The score is the fraction of the entity's information that the term discloses: 1 if the term only
    occurs in documents with the entity, 0 if they are independent. It is null for an entity that occurs
    in every document, since its information content is zero.

    Counts are pre-aggregated before the shuffle, and ``wording`` acts as a salt that spreads hot pairs
    across tasks. An entity below the minimum support can't have a pair that meets it, so it is pruned
    before pairs are generated.
    """

    def count_with_min_support(
        df: DataFrame, keys: list[str], count_col: str
    ) -> DataFrame:
        counts = F.count("*").alias(count_col), F.count_distinct("wording").alias(
            "n_contexts"
        )
        return materialize(
            df.groupBy(keys)
            .agg(*counts)
            .filter(F.col("n_contexts") >= policy.min_contexts)
        )

    by_entity = mentions.select("wording", F.explode("entities").alias("entity"))
    entity_counts = count_with_min_support(by_entity, ["entity"], "n_entity").drop(
        "n_contexts"
    )
    pair_counts = count_with_min_support(
        _entity_term_pairs(mentions, entity_counts), ["entity", "term"], "n_both"
    )
    term_counts = materialize(
        _term_counts(docs, KeyFilter(pair_counts, "term"), policy)
    )
    joined = salted_join(
        salted_join(pair_counts, entity_counts, ["entity"]), term_counts, ["term"]
    )

    information_content = F.log2(F.lit(docs.count()) / F.col("n_entity"))
    mutual_information = information_content + F.log2(F.col("n_both") / F.col("n_term"))
    return joined.withColumn(
        "disclosure", F.try_divide(mutual_information, information_content)
    )


def _revealing_terms(docs: DataFrame, policy: Policy) -> DataFrame:
    """Return the terms and generalised forms that disclose a document's entities, for documents with any."""
    mentions = materialize(entity_mentions(docs, policy))
    risky_pairs = compute_disclosure_scores(docs, mentions, policy).filter(
        F.col("disclosure") > policy.max_disclosure
    )
    risky_pairs = materialize(risky_pairs.select("entity", "term"))
    candidates = _entity_term_pairs(mentions, risky_pairs).filter(
        KeyFilter(risky_pairs, "term").passes("term")
    )
    matched_pairs = filter_by_keys(candidates, risky_pairs, ["entity", "term"])
    terms_by_document = materialize(
        matched_pairs.groupBy("document").agg(F.collect_set("term").alias("terms"))
    )
    release_materialized(mentions)
    return terms_by_document


def _redact_text(text: str, revealing_terms: set[str], policy: Policy) -> dict:
    """Return the redacted ``spans`` and the redacted ``text``, which is None if there are no spans."""
    entity_spans = policy.entity_spans(text)
    replacements = {span: f"[{span.kind.upper()}]" for span in entity_spans}
    for match in _terms_outside(text, entity_spans) if revealing_terms else ():
        if (term := match[0].lower()) in revealing_terms:
            generalised = policy.general_form(term)
            if generalised and generalised not in revealing_terms:
                replacements[Span(GENERALISED, *match.span())] = generalised
            else:
                replacements[Span(REMOVED, *match.span())] = f"[{REMOVED.upper()}]"

    spans = sorted(replacements, key=lambda span: (span.start, KINDS.index(span.kind)))
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    return {"spans": spans, "text": "".join([*parts, text[cursor:]]) if spans else None}


def sanitise(
    docs: DataFrame, policy: Policy = Policy(), spans_col: str = "spans"
) -> DataFrame:
    """Mask the entities in ``text``, and generalise or remove the terms that disclose them.

    Each entity is replaced by a placeholder for its kind, such as ``[EMAIL]``; overlapping entities use the
    first one's kind. A term that disclose an entity is replaced throughout every document containing that
    entity. Documents without entities, including null texts, are unchanged. `spans_col` is added or replaced
    with the (kind, start, end) spans in code points of the original text, sorted by start, then `KINDS` order.

    All rows and other columns are preserved, regardless of id. Duplicate rows each count towards the
    probabilities, but count as a single context, and get the same result.
    """
    terms_col = temp_column_name("revealing")
    result_col = temp_column_name("result")

    @F.arrow_udf(_RESULT_DDL)
    def redact(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        rows = zip(texts, term_lists.to_pylist())
        return pa.array(
            [
                _redact_text(text.as_py(), set(terms or ()), policy)
                for text, terms in rows
            ],
            _RESULT,
        )

    joined = join_by_document_key(docs, _revealing_terms(docs, policy), terms_col)
    redacted = joined.withColumn(result_col, redact(policy.suspect_text(), terms_col))
    output_cols = {
        "text": F.coalesce(F.col(result_col)["text"], "text"),
        spans_col: F.col(result_col)["spans"],
    }
    return redacted.withColumns(output_cols).drop(terms_col, result_col)
