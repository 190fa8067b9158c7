"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import make_comment, make_raw_comments_df, collect_sorted
from threadtrail.operators.audiences import compute_audience_overlap
from threadtrail.operators.comments import get_current_comments
from threadtrail.operators.conversations import group_conversations_by_target
from threadtrail.plans import archives, comments, inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_scan_prunes_unused_columns(spark, awkward_dir, plan_of):
    plan = plan_of(comments.group_sizes(spark, awkward_dir))
    assert (
        "struct<id:string,link_id:string,parent_id:string,retrieved_on:bigint>" in plan
    )


def test_comments_are_partially_deduplicated_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(comments.clean_comments(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)
    assert plan.count(") Exchange") == 1


def test_link_extraction_avoids_text_shuffle_and_python_udfs(
    spark, awkward_dir, plan_of
):
    for result_df in (
        comments.extract_links(spark, awkward_dir),
        inputs.load_all_links(spark, awkward_dir),
    ):
        plan = plan_of(result_df)
        assert "id" in shuffled_columns(plan)
        assert "body" not in shuffled_columns(plan)
        assert "Python" not in plan


def test_unneeded_text_is_filtered_before_shuffle(spark, awkward_dir, as_if_large):
    plan = (
        group_conversations_by_target(inputs.load_comment_history(spark, awkward_dir))
        ._jdf.queryExecution()
        .executedPlan()
    )
    pre_shuffle_plan = re.split(r"WindowGroupLimit.*Partial", plan.toString())[1]
    assert re.match(
        r"(?s)((?!Exchange).)*Filter [^\n]*xxhash64\(id.*FileScan[^\n]*body",
        pre_shuffle_plan,
    )


def test_month_range_filter_is_pushed_down(spark, awkward_dir, plan_of):
    assert "PushedFilters: [In(file_name" in plan_of(
        archives.archive_month_coverage(spark, awkward_dir)
    )


def test_target_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(
        inputs.create_populated_store(spark, awkward_dir).read_target("pics")
    )
    assert "EqualTo(match_group,pics)" in plan


def test_bots_in_every_community_do_not_cause_pair_explosion(spark):
    n_communities = 30_000
    bots = ["bot1", "bot2", "bot3", "bot4"]
    records = [
        make_comment(f"{author}{n}", "t3_p", author=author, subreddit=f"c{n}")
        for n in range(n_communities)
        for author in (bots + ["ann"] if n < 2 else bots)
    ]
    overlap_df = compute_audience_overlap(
        get_current_comments(make_raw_comments_df(spark, records))
    )
    assert collect_sorted(overlap_df) == [("c0", "c1", 5, 5, 5, 1.0)]
