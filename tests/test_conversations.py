"""Tests for conversation trimming, grouping and graph rendering on small, hand-checkable threads."""

from pyspark.sql import functions as F

from tests.support import (
    make_comment,
    make_df,
    json_lines,
    make_raw_comments_df,
    collect_sorted,
)
from threadtrail.operators import (
    chains,
    conversations,
    display,
    groups,
    payloads,
    threads,
)
from threadtrail.operators.comments import (
    filter_linking,
    deduplicate_comments,
    get_thread_comments,
)
from threadtrail.schema import GROUP_COLUMNS, STORED_GROUP_SCHEMA
from threadtrail.sources import tables


def make_thread_comments_df(spark, *comments):
    return get_thread_comments(make_raw_comments_df(spark, comments))


def test_deduplicates_to_latest_version_before_filtering(spark):
    comments_df = make_thread_comments_df(
        spark,
        make_comment("a", "t3_p", "r/old", retrieved_on=None),
        make_comment("a", "t3_p", "r/new", retrieved_on=-5),
        make_comment("b", "t3_p", "r/new", retrieved_on=1),
        make_comment("b", "t5_x", "r/new", retrieved_on=2),
        make_comment("c", "t3_p", "r/other"),
    )
    assert collect_sorted(filter_linking(comments_df, "new"), "id") == [("a",)]


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    versions = [
        make_comment("a", "t3_p", "x", author=None),
        make_comment("a", "t3_p", None, author="x"),
    ]
    forward_result, reversed_result = (
        deduplicate_comments(
            make_raw_comments_df(spark, rows).coalesce(1), break_ties=True
        ).collect()
        for rows in (versions, versions[::-1])
    )
    assert forward_result == reversed_result


def test_singleton_and_null_groups_are_dropped(spark):
    df = make_df(spark, enumerate(["p", "p", "q", None, None]), "id int, post string")
    assert collect_sorted(groups.drop_singleton_groups(df, "post")) == [
        (0, "p", 2),
        (1, "p", 2),
    ]


def test_only_components_with_a_link_are_kept(spark):
    rows = [(1, ""), (1, None), (2, ""), (2, "a"), (2, "a"), (3, "")]
    matched_df = groups.keep_matched_components(
        make_df(spark, rows, "component int, match string")
    )
    assert collect_sorted(matched_df) == [(2, ""), (2, "a"), (2, "a")]


def test_component_is_replicated_once_per_distinct_target(spark):
    rows = [
        (1, 1, "a"),
        (1, 2, "a"),
        (2, 3, "b"),
        (2, 4, "a"),
        (3, 5, "b"),
        (3, 6, ""),
        (4, 7, ""),
    ]
    joined_df = groups.join_by_target(
        make_df(spark, rows, "component int, id int, match string")
    )
    expected = [
        *(("a", comment_id) for comment_id in (1, 2, 3, 4)),
        *(("b", comment_id) for comment_id in (3, 4, 5, 6)),
    ]
    assert collect_sorted(joined_df, "match_group", "id") == expected


def test_trim_to_link_paths_respects_min_hops(spark):
    comments_df = make_thread_comments_df(
        spark,
        make_comment("1", "t3_p"),
        make_comment("2", "1"),
        make_comment("3", "1", "r/one"),
        make_comment("4", "t3_q"),
        make_comment("5", "4"),
        make_comment("6", "4"),
        make_comment("7", "6", "r/two"),
        make_comment("8", "7"),
        make_comment("9", "t3_q", "r/top"),
    )
    for min_hops, expected_ids in [(0, "134679"), (1, "13467"), (2, "467"), (3, "")]:
        trimmed_df = conversations.trim_to_link_paths(comments_df, min_hops)
        assert collect_sorted(trimmed_df, "id") == [
            (comment_id,) for comment_id in expected_ids
        ]


def test_grouping_handles_deep_reply_chains(spark):
    chain = [
        make_comment(str(n), str(n - 1), "r/deep", link_id=f"t3_{n % 7}")
        for n in range(1, 5000)
    ]
    grouped_df = conversations.group_conversations_by_target(
        make_thread_comments_df(spark, make_comment("0", "t3_p"), *chain)
    )
    summary_df = grouped_df.groupBy("match_group", "component", "count").agg(
        F.count("*")
    )
    assert collect_sorted(summary_df) == [("deep", "0", 5000, 5000)]


def test_components_connect_through_cycles_but_not_posts_or_missing_parents(spark):
    parents = {
        "a": "t3_p",
        "b": "t3_p",
        "c": "gone",
        "d": "gone",
        "e": "g",
        "f": "g",
        "g": "f",
    }
    comments_df = make_thread_comments_df(
        spark,
        *(
            make_comment(comment_id, parent_id)
            for comment_id, parent_id in parents.items()
        ),
    )
    labels = collect_sorted(
        threads.connected_components(comments_df), "id", "component"
    )
    assert labels == list(zip("abcdefg", "abcdeee"))


def test_build_reply_graph_accepts_custom_column_names(spark):
    df = make_df(spark, [("a", "gone", 1)], "key string, up string, score int")
    vertices_df, edges_df = threads.build_reply_graph(
        df, id_col="key", src_col="key", dst_col="up"
    )
    assert vertices_df.columns == ["id", "up", "score"]
    assert collect_sorted(edges_df, "src", "dst") == [("a", "gone")]


def test_build_reply_edges_accepts_custom_column_names(spark):
    comments = [
        make_comment("a", "t3_p"),
        make_comment("b", "a", link_id="t3_q"),
        make_comment("c", "gone"),
    ]
    comments.append(make_comment("t3_p", "a"))
    renamed_df = make_thread_comments_df(spark, *comments).withColumnsRenamed(
        {"id": "key", "parent_id": "up"}
    )
    edges_df = threads.build_reply_edges(
        renamed_df.withColumn("tail", F.upper("key")), "key", "tail", "up"
    )
    assert collect_sorted(edges_df) == [
        ("A", "t3_p", "post", False),
        ("B", "a", "comment", True),
        ("C", "gone", "absent", False),
        ("T3_P", "a", "comment", False),
    ]


def test_payload_serialization_round_trip(spark, awkward_dir):
    grouped_df = conversations.group_conversations_by_target(
        get_thread_comments(tables.raw_comments(spark, awkward_dir))
    )
    parsed_df = payloads.parse_payloads(
        payloads.assemble_payloads(payloads.to_payload_chunks(grouped_df)),
        GROUP_COLUMNS[1:],
    )
    expected_df = grouped_df.select(
        [F.col(name).cast("string") for name in GROUP_COLUMNS]
    )
    assert collect_sorted(parsed_df, *GROUP_COLUMNS) == collect_sorted(expected_df)


def make_stored_comment(comment_id, parent_id, match="", **fields):
    return {
        "id": comment_id,
        "parent_id": parent_id,
        "match": match,
        "subreddit": "home",
    } | fields


def test_stored_chains_require_two_comments_but_not_a_top_level_comment(spark):
    pics_payload = json_lines(
        make_stored_comment("alone", "gone", "pics"),
        make_stored_comment("link", "above", "pics"),
        make_stored_comment("above", "gone"),
        make_stored_comment("elsewhere", "above", "Pics"),
        make_stored_comment("loop", "loop", "pics"),
    )
    other_payload = json_lines(make_stored_comment("gone", "t3_p"))
    stored_df = make_df(
        spark, [("pics", pics_payload), ("other", other_payload)], STORED_GROUP_SCHEMA
    )
    result = collect_sorted(
        chains.build_target_chains(stored_df), "seed_id", "hop", "id"
    )
    assert result == [("link", 0, "link"), ("link", 1, "above")]


def test_renders_complete_dot_document(spark):
    payload = json_lines(
        make_stored_comment(
            "b", "a", "pics", author='q"\\', score="3", body="r/pics", subreddit="art"
        ),
        make_stored_comment("a", "t3_p", author="ann", score=1, body="Where?"),
    )
    stored_df = make_df(spark, [("pics", payload), ("bare", "")], STORED_GROUP_SCHEMA)
    statements_df = display.build_graph_statements(
        stored_df, display.build_labelled_edges(stored_df)
    )
    empty_graph, pics_graph = collect_sorted(display.documents(statements_df))

    assert empty_graph[:4] == ("bare", 0, 0, 1)
    assert pics_graph[:4] == ("pics", 2, 2, 3)
    assert pics_graph[4].splitlines() == [
        'digraph "pics" {',
        '  label="Comment graph for /r/pics";',
        "  fontsize=50;",
        '  subgraph "cluster_art" {',
        "    style=filled; color=lightgrey;",
        '    label="/r/art";',
        '    "a" -> "b";',
        "  }",
        '  subgraph "cluster_home" {',
        "    style=filled; color=lightgrey;",
        '    label="/r/home";',
        '    "t3_p" -> "a";',
        "  }",
        '  "subreddit_name" [label="pics", shape=doublecircle];',
        '  "a" [label="ann',
        "1",
        'Where", shape=box];',
        '  "b" [label="q\\"\\\\',
        "3",
        'r/pics", shape=box];',
        "}",
    ]
