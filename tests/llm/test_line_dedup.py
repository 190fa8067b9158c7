import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted
from threadtrail.llm import line_dedup
from threadtrail.llm.line_dedup import remove_repeated_chunks


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hashed(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode(), 42)


def reference_chunks(lines: list[str]) -> set[tuple[int, int]]:
    hashes = [0, *map(hashed, lines)]
    rolling_hashes = [
        to_int64(curr ^ (prev << 1 | prev >> 63))
        for prev, curr in zip(hashes, hashes[1:])
    ]
    chunks = set()
    for remainder in range(3):
        boundaries = sorted(
            {
                0,
                len(lines),
                *(
                    n + 1
                    for n, value in enumerate(rolling_hashes)
                    if value % 3 == remainder
                ),
            }
        )
        chunks.update(zip(boundaries, boundaries[1:]))
    return chunks


def is_removable(content: str) -> bool:
    stripped = content.encode().strip()
    return b"\n" in stripped and len(stripped) >= 40


def find_repeated_line_numbers(
    lines: list[str], occurrences: dict[str, list]
) -> set[int]:
    """Return line numbers in duplicate runs by extending matches from each line's earlier `occurrences`."""
    repeated = set()
    for start, line in enumerate(lines):
        for other_lines, other_start in occurrences[line] if line.strip() else ():
            for last, (current_line, other_line) in enumerate(
                zip(lines[start:], other_lines[other_start:]), start
            ):
                if current_line != other_line:
                    break
                if current_line.strip() and is_removable(
                    "\n".join(lines[start : last + 1])
                ):
                    repeated.update(range(start, last + 1))
        occurrences[line].append((lines, start))
    return repeated


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen = set()
    occurrences = defaultdict(list)
    removed = {row: set() for row in rows}
    non_empty_rows = [row for row in removed if row[1]]
    for row in sorted(
        non_empty_rows, key=lambda r: (r[0] is None, r[0] or 0, to_int64(hashed(r[1])))
    ):
        lines = row[1].split("\n")
        removed[row] |= find_repeated_line_numbers(lines, occurrences)
        for start, stop in sorted(reference_chunks(lines)):
            content = "\n".join(lines[start:stop])
            if is_removable(content) and content in seen:
                removed[row].update(range(start, stop))
            seen.add(content)

    def drop_removed_lines(doc_id, text):
        return text and "\n".join(
            x for n, x in enumerate(text.split("\n")) if n not in removed[doc_id, text]
        )

    return [
        (row[0], drop_removed_lines(*row), sorted(removed[row]), "extra")
        for row in rows
    ]


def generate_lines(first_seed: int, n: int) -> list[str]:
    return [generate_text(seed, 8) for seed in range(first_seed, first_seed + n)]


PASSAGE = generate_lines(0, 14)
SHIFTED_ROWS = [
    (
        n,
        "\n".join(
            [*generate_lines(100 * n, n), *PASSAGE, *generate_lines(100 * n + 50, 3)]
        ),
    )
    for n in range(1, 8)
]
ROWS = [
    *EDGE_CASE_ROWS,
    *SHIFTED_ROWS,
    SHIFTED_ROWS[0],
    SHIFTED_ROWS[1],
    (None, SHIFTED_ROWS[2][1]),
    (20, SHIFTED_ROWS[3][1]),
    (21, "\n".join(generate_lines(2000, 9) * 3)),
    (22, "\n".join([*generate_lines(3000, 2), PASSAGE[4], *generate_lines(3100, 2)])),
    *((n, "ok\nfine\n" + " \n" * 50) for n in (23, 24)),
    (25, "\n".join(map(str, range(20_000)))),
]


def test_matches_sequential_reference_implementation(spark):
    deduped_df = remove_repeated_chunks(documents(spark, ROWS))
    result = collect_sorted(deduped_df, "doc_id", "text", "removed_lines", "lines")
    assert_same_rows(result, reference_line_dedup(ROWS))

    texts = {doc_id: text for doc_id, text, *_ in result}
    assert (
        texts[1] == SHIFTED_ROWS[0][1] and texts[20] == "" and PASSAGE[4] in texts[22]
    )
    for doc_id, text in SHIFTED_ROWS[1:]:
        removed_lines = set(text.split("\n")) - set(texts[doc_id].split("\n"))
        assert removed_lines == set(PASSAGE)


def test_fully_removes_short_duplicate_passages_in_different_contexts(spark):
    passages = [generate_lines(10 * n, 2 + n % 5) for n in range(50)]
    passages += [
        ["a", "b", generate_text(700, 12), "", " ", "c", "d"],
        list("efghijklmnopqrstuvwxy"),
    ]
    rows, expected = [], []
    for n, passage in enumerate(passages * 2):
        before, after = generate_lines(5000 + 2 * n, 2)
        rows.append((n, "\n".join([before, *passage, after])))
        expected.append(rows[-1] if n < len(passages) else (n, f"{before}\n{after}"))
    assert_same_rows(
        collect_sorted(
            remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
        ),
        expected,
    )


def test_detects_duplicate_runs_of_short_blank_and_padded_lines(spark):
    rng = random.Random(3)
    choices = ["", " \t", "a", "  ok  ", "üüüüüü", "twelve bytes", generate_text(1, 12)]
    rows = [
        (n, "\n".join(rng.choices(choices, k=rng.randint(1, 14)))) for n in range(200)
    ]
    deduped_df = remove_repeated_chunks(documents(spark, rows))
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id", "text", "removed_lines", "lines"),
        reference_line_dedup(rows),
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        line_dedup, "_digest", lambda content: F.length(content).cast("long") % 2
    )
    deduped_df = remove_repeated_chunks(documents(spark, ROWS))
    assert_same_rows(
        collect_sorted(deduped_df, "doc_id", "text", "removed_lines", "`a.b`"),
        reference_line_dedup(ROWS),
    )


def test_handles_empty_input_and_rejects_invalid_mean_lines(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="mean_lines"):
        remove_repeated_chunks(documents(spark, []), mean_lines=1)
