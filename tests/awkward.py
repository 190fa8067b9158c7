"""Generate a small test dataset with many edge cases. All names and texts are synthetic."""

import json
import random
from datetime import datetime
from pathlib import Path

from tests.support import json_lines, write_data_dir

NAMES = ["pics", "Pics", "pic", "pixs", "007", "7", "maps", "cats", "cars", "x" * 300]
COMMUNITIES = ["pics", "PICS", "maps", "cats", "cars", "007", "a b", 'q"\\', "", None]
AUTHORS = [*"abcdefghijkl", "[deleted]", 'é"\\', "two\nlines", "", None]
TEXTS = [
    None,
    "",
    "  ",
    "plain Words and more WORDS",
    "what now? tab\there\r\nand é   \U0001f600 Kelvin",
    'a "quoted" back\\slash & 100%s of [it]',
    "w" * 130 + " x" + " " * 70 + "y " * 40,
    "color/size and /R/pics",
]
LINK_FORMS = [
    *["r/{}", "/r/{}"] * 4,
    "/r/{}\n",
    "r/{}\r\n",
    "r/{}\n\n",
    "/r/{}/",
    "ér/{} or r/cats",
]
# 2010-11-30 22:00 UTC, so that timestamps cross day and month boundaries.
START = 1_291_154_400


def _random_body(rng: random.Random) -> str | None:
    is_link = rng.random() < 0.45
    return (
        rng.choice(LINK_FORMS).format(rng.choice(NAMES))
        if is_link
        else rng.choice(TEXTS)
    )


def _random_comment_version(
    rng: random.Random, ids: list[str], index: int, retrieved_on: int | None
) -> dict:
    timestamp = START + rng.choice(
        [0, 1, 1800, 1801, 3600, 7200, 86_400, 86_401, 2_592_000, 9_000_000]
    )
    recent_ids = ids[max(0, index - 6) : index] or ids
    invalid_parent_ids = [
        None,
        "",
        "t1_",
        "t5_x",
        "t1_gone",
        f"T1_{ids[0]}",
        f"t1_{ids[index]}",
    ]
    parent_ids = [
        f"t1_{rng.choice(recent_ids)}",
        "t3_p",
        f"t1_{rng.choice(ids)}",
        rng.choice(invalid_parent_ids),
    ]
    return {
        "id": ids[index],
        "parent_id": rng.choices(parent_ids, [65, 20, 7, 8])[0],
        "link_id": rng.choice(["t3_p", "t3_p", "t3_q", f"t3_{index}", "", None]),
        "author": rng.choice([*AUTHORS, *["bot"] * 8]),
        "body": _random_body(rng),
        "score": rng.choice([None, -3, 0, 1, 1, 2**31 - 1, -(2**31)]),
        "subreddit": rng.choice(COMMUNITIES),
        "created_utc": rng.choice(
            [*[str(timestamp)] * 25, None, "", f"{timestamp}.0", f"{timestamp}\n", "7"]
        ),
        "retrieved_on": retrieved_on,
    }


def _random_raw_comments(rng: random.Random, ids: list[str]) -> list[dict]:
    comments = [
        _random_comment_version(rng, ids, index, retrieved_on)
        for index in range(len(ids))
        for retrieved_on in rng.sample([None, -1, 10, 20], rng.choice([1, 1, 1, 2, 3]))
    ]
    cycle_ids = ["ring0", "ring1", "ring2", "ring0"]
    for id_, parent in [*zip(cycle_ids, cycle_ids[1:]), ("below", "ring1")]:
        comments.append(
            comments[0] | {"id": id_, "parent_id": f"t1_{parent}", "body": "r/pics"}
        )
    comments += rng.sample(comments, 20)
    rng.shuffle(comments)
    return comments


def _maybe_corrupt(rng: random.Random, line: str) -> str:
    """Return a corrupted line with 12% probability, otherwise the original line."""
    corrupt_lines = [
        "",
        " \t",
        line[:-9],
        line[9:],
        line + line,
        f"[{line}]",
        "null",
        "timed out",
        "{}",
    ]
    return rng.choice(corrupt_lines) if rng.random() < 0.12 else line


def _random_archive_lines(rng: random.Random, ids: list[str]) -> list[tuple]:
    months = [
        "2005-11",
        "2005-12",
        "2006-12",
        "2007-01",
        "2011-01",
        "2011-01",
        "2011-02",
    ]
    schema_drifts = [
        {"score": "20", "archived": "yes"},
        {"score": 0.5, "ups": 2**40},
        {"edited": False, "created_utc": START},
        {"awards": {"id": "inner"}, "reports": []},
        {"id": None},
        *[{}] * 25,
    ]
    lines = []
    for line_id, index in enumerate(
        [*range(len(ids)), *rng.sample(range(len(ids)), 40)]
    ):
        extra_suffix = ".1" if rng.random() < 0.03 else ""
        file_name = f"RC_{months[index * len(months) // len(ids)]}.bz2{extra_suffix}"
        retrieved_on = (
            rng.choice([None, 10, 15, 30])
            if line_id < len(ids)
            else rng.choice([5, 40])
        )
        fields = _random_comment_version(rng, ids, index, retrieved_on) | rng.choice(
            schema_drifts
        )
        line = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        lines.append((line_id, file_name, _maybe_corrupt(rng, line)))
    return [*lines, (-1, "RC_2006-02.bz2", " ")]


def _random_payload(rng: random.Random, key: str, size: int) -> str:
    lines = []
    for index in [*range(size), *rng.sample(range(size), size // 8)]:
        fields = {
            "match_group": "other",
            "id": f"s{index}",
            "parent_id": rng.choice(
                [*[f"s{index - 1}"] * 4, f"s{rng.randrange(size)}", "t3_p"]
            ),
            "author": rng.choice(AUTHORS),
            "body": rng.choice(TEXTS),
            "score": rng.choice([20, "20", -1, None]),
            "subreddit": rng.choice(COMMUNITIES),
            "post_id": rng.choice(["t3_p", "t3_q"]),
            "match": rng.choice([key, key.upper(), "maps", "", ""]),
        }
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.96
        }
        lines.append(
            _maybe_corrupt(rng, json.dumps(sampled_fields, ensure_ascii=False))
        )
    return json_lines(*lines)


def write_edge_case_data(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    ids = ["t3_p", "t3abc", "t1_x", "é", *(f"c{index}" for index in range(380))]
    group_sizes = {
        "pics": 60,
        "Pics": 12,
        "007": 12,
        "cars": 1,
        "x" * 300: 5,
        "empty": 0,
        'a"b\\': 8,
    }
    requested_names = [
        *NAMES,
        *group_sizes,
        None,
        "",
        "pics\n",
        " pics",
        "../pics",
        "/r/pics",
        "é",
    ]
    requests = [
        (index, datetime(2011, 3, 1), rng.choice(requested_names))
        for index in range(90)
    ]
    return write_data_dir(
        output_dir,
        raw_comments=_random_raw_comments(rng, ids[:300]),
        archive_lines=_random_archive_lines(rng, ids[180:]),
        stored_groups=[
            (key, _random_payload(rng, key, size)) for key, size in group_sizes.items()
        ],
        graph_requests=[*requests, *rng.sample(requests, 15)],
    )
