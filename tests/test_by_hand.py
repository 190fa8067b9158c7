"""Tests comparing query results on a small synthetic forum with hand-computed values.

a ann ── b bob r/pics ─┬─ c ann ── d cy r/maps ── e ann r/pics      x bob r/Pics (missing parent)
                       └─ f [deleted]
g ann (in pics) ── h bob r/pic (in pics)                            k cy (in pics)
"""

import pytest

from tests.support import (
    make_comment,
    make_df,
    json_lines,
    collect_sorted,
    write_data_dir,
)
from threadtrail.operators import payloads
from threadtrail.plans.catalog import get_all_queries
from threadtrail.schema import STORED_GROUP_SCHEMA

# 2011-02-01 00:00 UTC. Comment times below are offsets in seconds from this timestamp.
FEBRUARY = 1_296_518_400


def make_authored_comment(
    comment_id, parent_id, author, body, offset_seconds, **fields
):
    comment = make_comment(
        comment_id,
        parent_id,
        body,
        author=author,
        created_utc=str(FEBRUARY + offset_seconds),
        retrieved_on=5,
    )
    return comment | fields


COMMENT_VERSIONS = [
    make_authored_comment("k", "t3_q", "cy", "hello", -90, subreddit="pics"),
    make_authored_comment("a", "t3_p", "ann", "where?", -50),
    make_authored_comment("b", "a", "bob", "r/pics", -40, score=10),
    make_authored_comment("c", "b", "ann", "thanks", -30, score=2),
    make_authored_comment("d", "c", "cy", "r/maps", 10, score=-4),
    make_authored_comment("e", "d", "ann", "r/pics", 20, score=None),
    make_authored_comment("f", "b", "[deleted]", "meh", 30, score=7),
    make_authored_comment("g", "t3_q", "ann", "nice", 50, subreddit="pics"),
    make_authored_comment("h", "g", "bob", "r/pic", 60, subreddit="pics"),
    make_authored_comment("x", "gone", "bob", "r/Pics", 80),
    make_authored_comment("b", "a", "bob", "r/pics", -40, retrieved_on=1),
    make_authored_comment("d", "c", "cy", "r/pics", 10, retrieved_on=1),
    make_authored_comment("f", "b", "dee", "r/cats", 30, retrieved_on=1),
]


def make_stored_comment(comment_id, parent_id, **fields):
    defaults = dict.fromkeys(["author", "body", "score", "subreddit", "match"], "")
    return {"id": comment_id, "parent_id": parent_id} | defaults | fields


STORE = {
    "sound": json_lines(
        make_stored_comment("a", "t3_p"), "", make_stored_comment("b", "a")
    ),
    "empty": "",
    "worn": json_lines(
        "cut",
        {},
        make_stored_comment("a", "t3_p"),
        make_stored_comment("a", "gone"),
        make_stored_comment("b", "b"),
        make_stored_comment("c", "b", body=None),
    ),
}

EXPECTED = {
    "recommendation_follow_ups": [
        ("b", "pics", 2, 4, 3, 5, 2),
        ("d", "maps", 1, 1, 1, 0, 1),
        ("e", "pics", 0, 0, 0, 0, 0),
        ("h", "pic", 0, 0, 0, 0, 0),
    ],
    "recommendation_cascades": [
        ("d", "maps", "b", "pics", 2, "pics", 1),
        ("e", "pics", "d", "maps", 1, "pics", 2),
    ],
    "recommendation_conversions": [
        ("maps", 1, 0, 0, 0.0),
        ("pic", 1, 0, 0, 0.0),
        ("pics", 2, 1, 1, 1.0),
    ],
    "conversation_shapes": [
        ("a", "home", 6, 2, 3, 4, 2, 3, 1),
        ("g", "pics", 2, 1, 2, 1, 1, 1, 1),
        ("k", "pics", 1, 1, 1, 0, 1, 0, None),
    ],
    "month_boundary_losses": [("2011-01", 1, 0, 1, 0), ("2011-02", 3, 2, 3, 2)],
    "monthly_target_trends": [
        ("Pics", "2011-02", 1, 1, 1, 0, 1, 1),
        ("maps", "2011-02", 1, 1, 1, 0, 1, 1),
        ("pic", "2011-02", 1, 1, 1, 0, 1, 1),
        ("pics", "2011-01", 1, 1, 1, 0, 1, 1),
        ("pics", "2011-02", 1, 1, 0, 1, 2, 1),
    ],
    "author_migrations": [
        ("home", "pics", 2, 2, 2, 65.0),
        ("pics", "home", 2, 2, 1, 60.0),
    ],
    "resolve_target_names": [
        ("Pics", 1, "case", "pics"),
        ("maps", 1, "unknown", None),
        ("pic", 1, "typo", "pics"),
        ("pics", 2, "exact", "pics"),
    ],
    "link_revisions": [("cats", 0, 0, 1), ("maps", 0, 1, 0), ("pics", 1, 0, 1)],
    "referral_networks": [
        ("ann", "ann", 3, 4),
        ("bob", "ann", 3, 4),
        ("cy", "ann", 3, 4),
    ],
    "audit_stored_groups": [
        ("empty", 0, 0, 0, 0, 0, 0, False),
        ("sound", 2, 0, 0, 0, 0, 0, True),
        ("worn", 3, 2, 1, 1, 1, 2, False),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("forum"),
        raw_comments=COMMENT_VERSIONS,
        stored_groups=STORE.items(),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, data_dir, name):
    assert collect_sorted(get_all_queries()[name](spark, data_dir)) == EXPECTED[name]


def test_paginate_sorts_lines_lexicographically_per_target(spark):
    chunks_df = make_df(
        spark,
        [*(("pics", line) for line in "edcba"), ("maps", "z")],
        STORED_GROUP_SCHEMA,
    )
    expected = [
        ("maps", 1, "z"),
        ("pics", 1, "a\nb"),
        ("pics", 2, "c\nd"),
        ("pics", 3, "e"),
    ]
    assert collect_sorted(payloads.paginate(chunks_df, page_size=2)) == expected
