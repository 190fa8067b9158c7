"""Evaluate the models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pandas as pd
import pytest

from tests.support import (
    make_comment,
    connect_duckdb,
    make_df,
    make_raw_comments_df,
    collect_sorted,
)
from threadtrail.functions.links import MENTION
from threadtrail.models import link_replies, link_targets, stance, suggestions, topics
from threadtrail.models.fitting import NotConverged
from threadtrail.operators.comments import get_current_comments, get_thread_comments
from threadtrail.plans import models
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.models import CUTOFF
from threadtrail.sources import tables

pytestmark = pytest.mark.filterwarnings(
    "error::threadtrail.models.fitting.NotConverged"
)


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def select(data_dir, query):
    return connect_duckdb(data_dir).sql(f"{sql.WITH_CONVERSATIONS} {query}").fetchall()


def test_target_prediction_beats_majority_class_baseline(spark, data_dir):
    examples = select(
        data_dir,
        f"""SELECT c.id, c.target, c.time < {CUTOFF} FROM latest c JOIN latest p ON p.id = c.reply_to
        WHERE c.target IS NOT NULL AND c.time IS NOT NULL AND c.id <> p.id""",
    )
    counts = Counter(target for _, target, is_train in examples if is_train)
    classes = sorted(counts, key=lambda target: (-counts[target], target))[:20]
    held_out = sorted(
        (id_, target)
        for id_, target, is_train in examples
        if not is_train and target in classes
    )

    result = collect_sorted(models.predict_recommended_target(spark, data_dir))

    assert [row[:2] for row in result] == held_out
    assert {predicted for *_, predicted in result} <= set(classes)
    n_correct = sum(actual == predicted for _, actual, predicted in result)
    n_baseline_correct = sum(actual == classes[0] for _, actual in held_out)
    assert (n_correct - n_baseline_correct) / len(result) >= 0.3


def test_link_reply_scores_rank_well_and_are_calibrated(spark, data_dir):
    expected = select(
        data_dir,
        f"""SELECT id, EXISTS (FROM latest r WHERE r.reply_to = c.id AND r.target IS NOT NULL)
        FROM latest c WHERE time >= {CUTOFF}""",
    )
    result = collect_sorted(models.predict_link_replies(spark, data_dir))

    assert [row[:2] for row in result] == sorted(expected)
    scores = pd.DataFrame(result, columns=["id", "drew_link", "probability"])
    assert scores.probability.between(0, 1).all()
    assert scores.probability.mean() == pytest.approx(
        scores.drew_link.mean(), abs=0.015
    )
    positive_ranks = scores.probability.rank()[scores.drew_link]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores) - len(positive_ranks)
    )
    assert roc_auc >= 0.66


def count_model_and_baseline_hits(result, events, n, exclude_self):
    """Check that each subject gets `n` distinct unseen items, or all of them if there are fewer.

    Return the held-out hit counts of the model and the popularity baseline.
    """
    seen = defaultdict(set)
    held_out = {(subject, item) for subject, item, is_train in events if not is_train}
    for subject, item, is_train in events:
        if is_train:
            seen[subject].add(item)
    popularity = Counter(item for items in seen.values() for item in items)
    by_popularity = sorted(popularity, key=lambda item: (-popularity[item], item))
    recommended = defaultdict(dict)
    for subject, rank, item in result:
        recommended[subject][item] = rank

    assert recommended.keys() == seen.keys()
    baseline_hits = 0
    for subject, items in seen.items():
        excluded = items | {subject} if exclude_self else items
        candidates = [item for item in by_popularity if item not in excluded]
        assert recommended[subject].keys() <= set(candidates)
        assert sorted(recommended[subject].values()) == list(
            range(1, min(n, len(candidates)) + 1)
        )
        baseline_hits += sum((subject, item) in held_out for item in candidates[:n])
    return (
        sum((subject, item) in held_out for subject, _, item in result),
        baseline_hits,
    )


def test_recommended_communities_beat_popularity_baseline(spark, data_dir):
    events = select(
        data_dir,
        f"""SELECT person, subreddit, time < {CUTOFF} FROM latest
        WHERE person IS NOT NULL AND subreddit IS NOT NULL AND time IS NOT NULL""",
    )
    result = models.recommend_communities(spark, data_dir).collect()
    hits, baseline_hits = count_model_and_baseline_hits(
        result, events, 5, exclude_self=False
    )
    assert hits >= 2 * baseline_hits


def test_predicted_flows_beat_popularity_baseline(spark, data_dir):
    events = select(
        data_dir,
        f"""SELECT subreddit, target, time < {CUTOFF} FROM latest
        WHERE subreddit <> target AND time IS NOT NULL""",
    )
    result = models.predict_new_flows(spark, data_dir).collect()
    hits, baseline_hits = count_model_and_baseline_hits(
        result, events, 10, exclude_self=True
    )
    assert hits >= 1.2 * baseline_hits


def test_conversations_with_a_common_target_tend_to_share_a_topic(spark, data_dir):
    result = collect_sorted(models.conversation_topics(spark, data_dir))
    sizes = select(data_dir, "SELECT DISTINCT component, count FROM conversations")
    assert [row[:2] for row in result] == sorted(sizes)

    topic_ids = {component: topic_id for component, _, topic_id in result}
    assert set(topic_ids.values()) <= set(range(12))
    groups = select(
        data_dir, "SELECT list(DISTINCT component) FROM groups GROUP BY match_group"
    )
    related_pairs = {
        pair for (members,) in groups for pair in combinations(sorted(members), 2)
    }
    related_match_rate = sum(
        topic_ids[a] == topic_ids[b] for a, b in related_pairs
    ) / len(related_pairs)
    n_same_topic_pairs = sum(n * (n - 1) for n in Counter(topic_ids.values()).values())
    overall_match_rate = n_same_topic_pairs / (len(topic_ids) * (len(topic_ids) - 1))
    assert related_match_rate >= 2 * overall_match_rate


def test_topics_are_independent_of_row_order_and_case(spark, data_root):
    raw_df = tables.raw_comments(spark, str(data_root / "sf0.01"))
    equivalent_comments = [
        comment
        for name, body in [
            ("x", "Qim YUM sath"),
            ("y", "qim yum SATH"),
            ("m", None),
            ("n", "?"),
        ]
        for comment in (
            make_comment(name, "t3_p", body),
            make_comment(f"{name}2", name, f"r/{name}"),
        )
    ]
    raw_df = raw_df.union(make_raw_comments_df(spark, equivalent_comments))
    first, second = (
        dict(
            collect_sorted(
                topics.cluster_conversation_topics(get_thread_comments(df)),
                "component",
                "topic",
            )
        )
        for df in (raw_df, raw_df.repartition(5, "body"))
    )
    assert first == second
    assert (first["x"], first["m"]) == (first["y"], first["n"])


def make_timestamped_comment(id_, parent_id, body, timestamp, **fields):
    return make_comment(id_, parent_id, body, created_utc=str(timestamp), **fields)


def make_mentions_df(spark, records):
    return get_current_comments(make_raw_comments_df(spark, records), MENTION)


def test_target_prediction_uses_ancestor_text_not_link_text(spark):
    train_cases = [("kitten", "cats", 1)] * 3 + [("engine", "cars", 1)] * 4
    test_cases = [
        ("kitten", "cars", 9),
        ("engine", "cats", 9),
        (None, "cats", 9),
        ("kitten", "rare", 9),
    ]
    records = [
        make_timestamped_comment("loop1", "loop2", "r/cats", 9),
        make_timestamped_comment("loop2", "loop1", None, 9),
    ]
    for n, (word, target, timestamp) in enumerate(train_cases + test_cases):
        records += [
            make_timestamped_comment(f"top{n}", "t3_p", word, timestamp),
            make_timestamped_comment(f"mid{n}", f"top{n}", None, timestamp),
        ]
        records.append(
            make_timestamped_comment(f"link{n}", f"mid{n}", f"r/{target}", timestamp)
        )

    predictions_df = link_targets.predict_targets(
        make_mentions_df(spark, records), cutoff=5
    )
    expected = {"link7": "cats", "link8": "cars", "link9": "cars", "loop1": "cars"}
    assert dict(collect_sorted(predictions_df, "id", "predicted")) == expected


def test_target_prediction_uses_reply_cycle_text_except_link_text(spark):
    records = []
    for n, (word, target) in enumerate(
        [("kitten purring", "cats")] * 4 + [("engine", "cars")] * 3
    ):
        records += [
            make_timestamped_comment(f"top{n}", "t3_p", word, 1),
            make_timestamped_comment(f"link{n}", f"top{n}", f"r/{target}", 1),
        ]
    records += [
        make_timestamped_comment("self", "self", "engine", 9),
        make_timestamped_comment("below", "self", "r/cats", 9),
    ]
    cycle = {
        "ring0": "kitten purring r/cats",
        "ring1": None,
        "ring2": None,
        "ring3": "engine",
        "ring4": "",
    }
    records += [
        make_timestamped_comment(id_, f"ring{(n + 1) % 5}", body, 9)
        for n, (id_, body) in enumerate(cycle.items())
    ]
    records.append(make_timestamped_comment("under", "ring1", "r/cars", 9))

    predictions_df = link_targets.predict_targets(
        make_mentions_df(spark, records), cutoff=5
    )
    assert dict(collect_sorted(predictions_df, "id", "predicted")) == {
        "below": "cars",
        "ring0": "cars",
        "under": "cats",
    }


def test_link_reply_scores_have_no_label_leakage(spark):
    records = [
        make_timestamped_comment(f"old{n}", "t3_p", "where?" if n < 5 else "fine", 1)
        for n in range(20)
    ]
    records += [
        make_timestamped_comment(f"link{n}", f"old{n}", "r/pics", 2) for n in range(4)
    ]
    records += [
        make_timestamped_comment("a", "t3_p", "where?", 9),
        make_timestamped_comment("b", "t3_p", "where?", 9),
    ]
    records += [
        make_timestamped_comment("c", "t3_p", None, 9),
        make_comment("answer", "a", "r/pics"),
    ]

    a, b, c = collect_sorted(
        link_replies.predict_link_replies(make_mentions_df(spark, records), cutoff=5)
    )
    assert (a[1], b[1]) == (True, False)
    assert a[2] == b[2] > c[2]
    with pytest.warns(NotConverged):
        link_replies.predict_link_replies(
            make_mentions_df(spark, records), cutoff=5, max_iterations=1
        )


def test_recommendations_fall_back_to_popular_items(spark, as_if_large):
    popularity_df = make_df(
        spark, zip("abcdef", [9, 8, 8, 3, 2, 1]), "item string, popularity long"
    )
    seen_by_subject = {"new": "f", "old": "abcde", "sated": "abcdef"}
    seen_pairs = [
        (subject, item) for subject, items in seen_by_subject.items() for item in items
    ]
    scores = [("new", "e", 0.1), ("new", "f", 0.9), ("new", "unlisted", 0.5)]

    recommendations_df = suggestions.recommend_unseen_items(
        make_df(spark, seen_pairs, "subject string, item string"),
        make_df(spark, scores, "subject string, item string, score double"),
        popularity_df,
        n=3,
    )
    assert collect_sorted(recommendations_df) == [
        ("new", 1, "e"),
        ("new", 2, "a"),
        ("new", 3, "b"),
        ("old", 1, "f"),
    ]


def test_recommendations_match_brute_force_scoring(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    histories = dict(
        select(
            data_dir,
            f"""SELECT person, list(subreddit ORDER BY time, id) FROM latest
            WHERE person IS NOT NULL AND subreddit IS NOT NULL AND time < {CUTOFF} GROUP BY person""",
        )
    )
    popularity = Counter(
        name for history in histories.values() for name in set(history)
    )
    transitions = defaultdict(Counter)
    for history in histories.values():
        for source, target in [*pairwise(history), *pairwise(reversed(history))]:
            transitions[source][target] += source != target
    totals = {
        name: transitions[name].total() + suggestions.SHRINKAGE for name in popularity
    }

    def recommend_top_five(history):
        shares = {name: n / len(history) for name, n in Counter(history).items()}
        scores = {
            name: max(
                share * (transitions[source][name] / totals[source])
                for source, share in shares.items()
            )
            for name in popularity.keys() - shares.keys()
        }
        return sorted(
            scores, key=lambda name: (-scores[name], -popularity[name], name)
        )[:5]

    expected = [
        (author, rank, name)
        for author, history in histories.items()
        for rank, name in enumerate(recommend_top_five(history), 1)
    ]
    assert collect_sorted(models.recommend_communities(spark, data_dir)) == sorted(
        expected
    )


def test_stance_uses_sentiment_and_votes_and_counts_each_author_once(spark):
    opinions = {
        "liked": ("great r/liked", 5),
        "good": ("not good r/good", 5),
        "up": ("r/up", 900),
    }
    records = [
        make_comment(f"{target}{author}", "t3_p", body, score=score, author=author)
        for target, (body, score) in opinions.items()
        for author in "abc"
    ]
    records += [
        make_comment(f"ad{n}", "t3_p", "best r/pushed", score=None) for n in range(30)
    ]
    records += [
        make_comment("ask", "t3_p", "r/panned", score=None),
        make_comment("no", "ask", "awful"),
    ]
    records += [
        make_comment("self", "t3_p", "r/home"),
        make_comment("mute", "t3_p", "r/mute", score=None),
    ]

    by_target = {
        row.target: row
        for row in stance.stance_toward_targets(
            make_raw_comments_df(spark, records)
        ).collect()
    }
    assert {target: row.leaning for target, row in by_target.items()} == {
        **dict.fromkeys(["liked", "up", "pushed"], "favourable"),
        **dict.fromkeys(["good", "panned"], "unfavourable"),
        "mute": "neutral",
    }
    assert (by_target["pushed"].n_links, by_target["pushed"].n_voices) == (30, 1)
    assert by_target["pushed"].stance == pytest.approx(1 / 3, abs=1e-6)
    bases = [by_target[target].basis for target in ("liked", "panned", "mute")]
    assert bases == ["wording,approval", "reception", ""]


def test_stance_covers_every_flow_and_lists_contributing_signals(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = models.stance_toward_targets(spark, data_dir).collect()
    flows = select(
        data_dir,
        "SELECT subreddit, target, count(*) FROM latest WHERE subreddit <> target GROUP BY ALL",
    )
    assert sorted((row.source, row.target, row.n_links) for row in result) == sorted(
        flows
    )
    for row in result:
        assert row.basis == ",".join(
            name for name in stance.SIGNAL_WEIGHTS if row[name] is not None
        )
        assert -1 < row.stance < 1 and (row.basis or row.leaning == "neutral")
