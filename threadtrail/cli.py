"""Command-line interface. Run with ``python -m threadtrail <command> ...`` or ``spark-submit``."""

import itertools
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from threadtrail.commands import run_command, get_spark_session, summary
from threadtrail.functions.links import LINK_RULES, LinkRule
from threadtrail.jobs import ingest, layout, publish, serve
from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.operators.comments import get_thread_comments
from threadtrail.plans.catalog import get_all_queries
from threadtrail.schema import COMMENT_SCHEMA, REQUEST_SCHEMA
from threadtrail.sources import archives
from threadtrail.sources.stores import GraphStore, GroupStore
from threadtrail.sources.versioned import read_table
from threadtrail.streaming import comments, feeds, links, requests

COMMENT_STREAMS = {
    "groups": comments.maintain_groups,
    "daily-counts": links.maintain_daily_counts,
    "reply-pairs": links.maintain_reply_pairs,
    "bursts": links.maintain_bursts,
}
_CHOICES = {"rule": LINK_RULES, "result": COMMENT_STREAMS, "query": get_all_queries()}


def _rule(preset: str, pattern: str, capture: int) -> LinkRule:
    """Return a link rule for the Java regex `pattern`, or the preset if `pattern` is empty.

    `capture` is the index of the capture group containing the target name.
    """
    return LinkRule(pattern, capture) if pattern else LINK_RULES[preset]


def _read(path: str) -> DataFrame:
    return read_table(get_spark_session(), path)


def _read_comments(path: str) -> DataFrame:
    return _read(path).dropna(subset="id")


def list_queries() -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {summary(query)}")


def run_query(query: str, data_dir: str, output: str = "") -> None:
    """Run a named query, and show its first rows or write them all to a new Parquet folder."""
    result_df = get_all_queries()[query](get_spark_session(), data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def ingest_months(source: str, table: str, first_month: str, end_month: str) -> None:
    """Ingest the archives for a half-open range of months into a table partitioned by month."""
    ingest.ingest_archives(get_spark_session(), source, table, first_month, end_month)


def merge_months(source: str, table: str, first_month: str, end_month: str) -> None:
    """Upsert the archives for a range of months into a table with one row per comment."""
    raw_df = archives.read_comments_in_range(
        get_spark_session(), source, first_month, end_month
    ).drop("month")
    ingest.upsert_comments(raw_df.dropna(subset="id"), table).groupBy(
        "action"
    ).count().show()


def quarantine(lines: str, table: str, rejects: str) -> None:
    """Load valid records from a table of archive lines and quarantine the invalid ones."""
    ingest.quarantine_lines(_read(lines), table, rejects).read().groupBy(
        "reason"
    ).count().show()


def sort_by_post(raw: str, table: str) -> None:
    """Clean raw comments and write them clustered by post, keeping each thread in a single file."""
    layout.write_by_post(get_thread_comments(_read_comments(raw)), table)


def group(
    raw: str,
    table: str,
    rule: str = "whole-body",
    pattern: str = "",
    capture: int = 1,
    min_hops: int = 1,
) -> None:
    """Extract conversations from raw comments and write them to a table keyed by target."""
    comments_df = get_thread_comments(
        _read_comments(raw), _rule(rule, pattern, capture)
    )
    publish.write_group_table(comments_df, table, min_hops)


def refresh(
    raw: str,
    tables: str,
    rule: str = "whole-body",
    pattern: str = "",
    capture: int = 1,
    min_hops: int = 1,
) -> None:
    """Incrementally update the groups with new raw comments."""
    groups = IncrementalGroups(
        get_spark_session(), tables, _rule(rule, pattern, capture), min_hops
    )
    groups.apply(_read_comments(raw)).groupBy("change").count().show()


def publish_dump(
    dump: str,
    store: str,
    checkpoint_dir: str = "",
    edition: str = "",
    rule: str = "whole-body",
    pattern: str = "",
    capture: int = 1,
    min_hops: int = 1,
) -> None:
    """Group the conversations of one dump and upsert them into the store."""
    link_rule = _rule(rule, pattern, capture)
    publish.publish_dump(
        get_spark_session(),
        dump,
        store,
        checkpoint_dir,
        edition or None,
        link_rule,
        min_hops,
    )


def backfill(
    source: str,
    store: str,
    ledger: str,
    rule: str = "whole-body",
    pattern: str = "",
    capture: int = 1,
    min_hops: int = 1,
) -> None:
    """Publish every archive not marked complete in the ledger and print the processed months."""
    job = publish.Backfill(
        get_spark_session(),
        source,
        store,
        ledger,
        _rule(rule, pattern, capture),
        min_hops,
    )
    print(*job.run())


def fill_missing(
    raw: str,
    asked: str,
    store: str,
    rule: str = "whole-body",
    pattern: str = "",
    capture: int = 1,
    min_hops: int = 1,
) -> None:
    """Build the requested groups that are missing from the store."""
    comments_df = get_thread_comments(
        _read_comments(raw), _rule(rule, pattern, capture)
    )
    publish.fill_missing_groups(comments_df, _read(asked), store, min_hops).groupBy(
        "inserted"
    ).count().show()


def draw(store: str, graphs: str, asked: str = "") -> None:
    """Write a graph document for every stored target, or for those in a table of requests."""
    if asked:
        serve.serve_requests(store, _read(asked), graphs)
    else:
        serve.export_graphs(GroupStore(get_spark_session(), store).read(), graphs)


def redraw(store: str, graphs: str) -> None:
    """Update the graph documents, regenerating only targets whose payload has changed."""
    serve.update_graphs(get_spark_session(), store, graphs).groupBy(
        "action"
    ).count().show()


def show_graph(graphs: str, name: str) -> None:
    """Print one target's DOT document, streaming it in chunks to support any size."""
    chunks = GraphStore(get_spark_session(), graphs).stream(name)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        raise SystemExit(f"there is no graph for {name!r}")
    sys.stdout.writelines(itertools.chain([first_chunk], chunks))


def graph_files(graphs: str, output: str) -> None:
    """Export all DOT documents as text files under a new folder for bulk rendering."""
    GraphStore(get_spark_session(), graphs).write_files(output)


def catalog(store: str, output: str) -> None:
    """Write the first stored targets to a new folder as a JSON list."""
    serve.write_catalog(GroupStore(get_spark_session(), store).read(), output)


def whole_flow(
    source: str,
    first_month: str,
    end_month: str,
    output: str,
    rule: str = "whole-body",
    pattern: str = "",
    capture: int = 1,
    min_hops: int = 1,
) -> None:
    """Build the comment table, group store and graphs from the archives for a range of months."""
    link_rule = _rule(rule, pattern, capture)
    serve.archives_to_graphs(
        get_spark_session(), source, first_month, end_month, output, link_rule, min_hops
    )


def stream_archives(
    inbox: str, table: str, checkpoint: str, interval: str = ""
) -> None:
    """Stream archives from an input folder and upsert them into a cleaned comment table."""
    job = feeds.StreamJob(checkpoint, interval)
    comments.upsert_comment_stream(
        feeds.read_archive_stream(get_spark_session(), inbox), table, job
    ).awaitTermination()


def stream_comments(
    result: str, inbox: str, output: str, checkpoint: str, interval: str = ""
) -> None:
    """Stream raw comments from Parquet files in an input folder and update the selected result."""
    raw_df = feeds.read_parquet_stream(get_spark_session(), inbox, COMMENT_SCHEMA)
    job = feeds.StreamJob(checkpoint, interval)
    COMMENT_STREAMS[result](raw_df, output, job).awaitTermination()


def stream_requests(
    inbox: str, store: str, output: str, checkpoint: str, interval: str = ""
) -> None:
    """Serve graph requests streamed from Parquet files in an input folder."""
    requests_df = feeds.read_parquet_stream(get_spark_session(), inbox, REQUEST_SCHEMA)
    job = feeds.StreamJob(checkpoint, interval)
    requests.serve_request_stream(requests_df, store, output, job).awaitTermination()


COMMANDS = (
    list_queries,
    run_query,
    ingest_months,
    merge_months,
    quarantine,
    sort_by_post,
    group,
    refresh,
    publish_dump,
    backfill,
    fill_missing,
    draw,
    redraw,
    show_graph,
    graph_files,
    catalog,
    whole_flow,
    stream_archives,
    stream_comments,
    stream_requests,
)


def main(arguments: Sequence[str] | None = None) -> None:
    run_command("threadtrail", COMMANDS, arguments, _CHOICES)
