"""Queries that validate, ingest and publish the monthly dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtrail.functions.links import LinkRule
from threadtrail.jobs import ingest, publish, serve
from threadtrail.jobs.refresh import IncrementalGroups
from threadtrail.operators import archive_checks, payloads
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import (
    create_archive_folder,
    create_populated_store,
    create_month_dump,
)
from threadtrail.schema import CONVERSATION_COLUMNS
from threadtrail.scratch import new_scratch_path
from threadtrail.sources import archives, tables
from threadtrail.sources.key_value import FileStore, write_payloads
from threadtrail.sources.stores import CommentTable, GroupStore

# Half-open month ranges: the early archives awaiting ingestion, and the most recent archives.
BACKLOG = ("2005-12", "2007-01")
RECENT = ("2011-01", "2011-03")
PUBLISHED_MONTH = "2011-01"
SLASHED_LINK = LinkRule("/(r|R)/([A-Za-z0-9_]+)", group=2, marker="/")

_IN_BACKLOG = f"{sql.IS_ARCHIVE} AND month >= '{BACKLOG[0]}' AND month < '{BACKLOG[1]}'"
_IS_RECENT = f"{sql.IS_ARCHIVE} AND month >= '{RECENT[0]}' AND month < '{RECENT[1]}'"
IS_PUBLISHED = f"file_name = '{archives.archive_name(PUBLISHED_MONTH)}'"


def scan_comments_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one month's JSON Lines dump with the comment schema."""
    return archives.parse_comment_lines(
        archives.read_lines(spark, create_month_dump(spark, data_dir, PUBLISHED_MONTH))
    )


SCAN_COMMENTS_JSON_SQL = f"WITH {sql.TYPED_LINES_CTE} SELECT {sql.RAW_COLUMNS_SQL} FROM typed WHERE {IS_PUBLISHED}"


def scan_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the most recent months directly from their compressed archives."""
    return archives.read_comments_in_range(
        spark, create_archive_folder(spark, data_dir), *RECENT
    )


SCAN_MONTH_RANGE_SQL = f"WITH {sql.TYPED_LINES_CTE} SELECT month, {sql.RAW_COLUMNS_SQL} FROM typed WHERE {_IS_RECENT}"


def ingest_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the backlog archives into a table partitioned by month, and read it back."""
    source = create_archive_folder(spark, data_dir)
    table_path = new_scratch_path(spark, "comments")
    return ingest.ingest_archives(spark, source, table_path, *BACKLOG).read()


INGEST_MONTHLY_ARCHIVES_SQL = f"""WITH {sql.TYPED_LINES_CTE}
SELECT month, {sql.RAW_COLUMNS_SQL} FROM typed WHERE {_IN_BACKLOG}"""


def archive_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each backlog month has an archive, with its line and data quality counts."""
    return archive_checks.check_month_coverage(
        tables.archive_lines(spark, data_dir), *BACKLOG
    )


ARCHIVE_MONTH_COVERAGE_SQL = rf"""WITH {sql.TYPED_LINES_CTE},
found AS (
    SELECT *,
        CASE WHEN regexp_full_match(created_utc, '\d{{1,10}}') THEN created_utc::BIGINT END AS time
    FROM typed WHERE {sql.IS_ARCHIVE}
)
SELECT month, 'RC_' || month || '.bz2' IN (SELECT file_name FROM archive_lines) AS present,
    count(line_id) AS n_lines, count(line_id) - count(object) AS n_malformed,
    count(DISTINCT id) AS n_ids, count(*) FILTER ({sql.MONTH} <> month) AS n_misfiled
FROM (SELECT unnest({archives.month_range(*BACKLOG)}) AS month) LEFT JOIN found USING (month)
GROUP BY month"""


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and value types in each dump file against the comment schema."""
    return archive_checks.detect_schema_drift(tables.archive_lines(spark, data_dir))


ARCHIVE_SCHEMA_DRIFT_SQL = f"""WITH {sql.TYPED_LINES_CTE},
objects AS (
    SELECT file_name, object, count(*) OVER (PARTITION BY file_name) AS n_objects
    FROM typed WHERE object IS NOT NULL
),
declared AS (
    SELECT column_name AS field,
        replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS declared_type
    FROM (DESCRIBE raw_comments)
)
SELECT file_name, field,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS n_lines, count(*) / max(n_objects) AS share, declared_type
FROM (
    SELECT file_name, n_objects, unnest(json_keys(object)) AS field,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects
) LEFT JOIN declared USING (field)
GROUP BY ALL"""


def quarantine_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid dump lines, and return those quarantined to prevent data loss or corruption."""
    lines = tables.archive_lines(spark, data_dir)
    output_dir = new_scratch_path(spark, "validated")
    quarantine = ingest.quarantine_lines(
        lines, f"{output_dir}/comments", f"{output_dir}/quarantine"
    )
    return quarantine.read().drop("line")


QUARANTINE_ARCHIVE_LINES_SQL = f"""WITH {sql.TYPED_LINES_CTE},
checked AS (
    SELECT *, concat_ws(',',
        if(archived IS NULL AND (object ->> 'archived') IS NOT NULL, 'archived', NULL),
        if(controversiality IS NULL AND (object ->> 'controversiality') IS NOT NULL,
            'controversiality', NULL),
        if(downs IS NULL AND (object ->> 'downs') IS NOT NULL, 'downs', NULL),
        if(gilded IS NULL AND (object ->> 'gilded') IS NOT NULL, 'gilded', NULL),
        if(retrieved_on IS NULL AND (object ->> 'retrieved_on') IS NOT NULL, 'retrieved_on', NULL),
        if(score IS NULL AND (object ->> 'score') IS NOT NULL, 'score', NULL),
        if(score_hidden IS NULL AND (object ->> 'score_hidden') IS NOT NULL, 'score_hidden', NULL),
        if(ups IS NULL AND (object ->> 'ups') IS NOT NULL, 'ups', NULL)) AS lost
    FROM typed
)
SELECT line_id, file_name,
    CASE WHEN NOT {sql.IS_ARCHIVE} THEN 'stray_file' WHEN object IS NULL THEN 'malformed'
        WHEN id IS NULL THEN 'no_id' WHEN lost <> '' THEN 'bad_type'
        WHEN coalesce(parent_id[:3], '') NOT IN ('t1_', 't3_') THEN 'bad_parent' END AS reason,
    if(reason = 'bad_type', lost, NULL) AS bad_fields
FROM checked WHERE reason IS NOT NULL"""


def merge_archives_into_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all archives into a comment history table, and report the merge action for each id."""
    path = new_scratch_path(spark, "comments")
    ingest.load_comments(tables.raw_comments(spark, data_dir), path)
    base_version = CommentTable(spark, path).files.version
    actions = ingest.upsert_comments(
        ingest.parse_archive_comments(tables.archive_lines(spark, data_dir)), path
    )
    return CommentTable(spark, path).read_with_actions(actions, base_version)


MERGE_ARCHIVES_INTO_COMMENTS_SQL = f"""WITH {sql.TYPED_LINES_CTE},
offered AS (
    SELECT {sql.RAW_COLUMNS_SQL}, 'kept' AS action FROM raw_comments
    UNION ALL
    SELECT {sql.RAW_COLUMNS_SQL}, if(id IN (SELECT id FROM raw_comments), 'updated', 'inserted')
    FROM typed WHERE {sql.IS_ARCHIVE} AND id IS NOT NULL
)
FROM offered
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, action) = 1"""


def refresh_groups_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the comment history, apply the archives incrementally, and return the changes."""
    groups = IncrementalGroups(spark, new_scratch_path(spark, "groups"))
    groups.apply(tables.raw_comments(spark, data_dir))
    changes = groups.apply(
        ingest.parse_archive_comments(tables.archive_lines(spark, data_dir))
    )
    return changes.select("match_group", "id", "change", "component", "count")


REFRESH_GROUPS_INCREMENTALLY_SQL = f"""
WITH earlier AS ({sql.WITH_CONVERSATIONS} FROM groups),
later AS (
    WITH RECURSIVE copies AS ({MERGE_ARCHIVES_INTO_COMMENTS_SQL}), {sql.COMMENTS_CTES}, {sql.CONVERSATIONS_CTES}
    FROM groups
)
SELECT match_group, id,
    CASE WHEN e.count IS NULL THEN 'added' WHEN l.count IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    coalesce(l.component, e.component) AS component, coalesce(l.count, e.count) AS count
FROM earlier e FULL JOIN later l USING (match_group, id) WHERE e IS DISTINCT FROM l"""


def publish_month_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one monthly dump to the store, and read the whole store back as one row per payload line."""
    store_path = create_populated_store(spark, data_dir).path
    dump_path = create_month_dump(spark, data_dir, PUBLISHED_MONTH)
    publish.publish_dump(spark, dump_path, store_path, edition=PUBLISHED_MONTH)
    is_written = F.col("edition").eqNullSafe(PUBLISHED_MONTH).alias("written")
    lines = payloads.parse_payloads(
        GroupStore(spark, store_path).read(), CONVERSATION_COLUMNS
    )
    typed_lines = lines.withColumn("count", F.col("count").try_cast("long"))
    return typed_lines.select("match_group", is_written, *CONVERSATION_COLUMNS)


PUBLISH_MONTH_GROUPS_SQL = f"""WITH RECURSIVE {sql.TYPED_LINES_CTE}, {sql.STORED_CTES},
copies AS (FROM typed WHERE {IS_PUBLISHED} AND id IS NOT NULL), {sql.COMMENTS_CTES}, {sql.CONVERSATIONS_CTES}
SELECT match_group, true AS written, * EXCLUDE (match_group) REPLACE (score::VARCHAR AS score)
FROM groups
UNION ALL
SELECT match_group, false, object ->> 'component', {sql.LINKED_COLUMNS_SQL}, try_cast(object ->> 'count' AS BIGINT)
FROM unpacked JOIN stored_lines USING (match_group, line_no) ANTI JOIN groups USING (match_group)"""


def backfill_store_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all archives in chronological order, leaving each target's latest group in the store."""
    source = create_archive_folder(spark, data_dir)
    store_path = create_populated_store(spark, data_dir).path
    backfill = publish.Backfill(
        spark, source, store_path, new_scratch_path(spark, "ledger")
    )
    backfill.run()
    return backfill.summary()


# Defines the `copies` CTE. Prefixing ids with the month makes each file an independent forest.
_COPIES_BY_MONTH = f"""copies AS (
    SELECT * REPLACE (month || id AS id, regexp_replace(parent_id, '^t1_', 't1_' || month) AS parent_id)
    FROM typed WHERE {sql.IS_ARCHIVE} AND id IS NOT NULL
)"""

BACKFILL_STORE_BY_MONTH_SQL = f"""WITH RECURSIVE {sql.TYPED_LINES_CTE}, {sql.STORED_CTES},
{_COPIES_BY_MONTH}, {sql.COMMENTS_CTES}, {sql.CONVERSATIONS_CTES},
editions AS (
    SELECT match_group, id[:7] AS month, count(*) AS n FROM groups GROUP BY ALL
    UNION ALL
    SELECT match_group, NULL, count(*) FILTER (line <> '') FROM stored_lines GROUP BY match_group
)
SELECT match_group, max(e.month) AS month, count(e.month) AS n_months,
    arg_max(n, coalesce(e.month, '')) AS n_lines
FROM editions e GROUP BY match_group"""


def publish_archives_to_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all archives through a file store writer, using a custom link pattern and minimum depth."""
    store = FileStore(spark, new_scratch_path(spark, "files"))
    write_payloads(tables.stored_groups(spark, data_dir), store.writer())
    source = create_archive_folder(spark, data_dir)
    months = archives.list_available_months(spark, source)
    dump_paths = [f"{source}/{archives.archive_name(month)}" for month in months]
    published = publish.publish_dumps(
        spark, dump_paths, store.writer(), SLASHED_LINK, min_hops=2
    )
    month = F.get(F.lit(months).cast("array<string>"), F.col("dump")).alias("month")
    return (
        store.read()
        .join(published, "match_group", "left")
        .select("match_group", month, "payload")
    )


PUBLISH_ARCHIVES_TO_WRITER_SQL = f"""WITH RECURSIVE {sql.TYPED_LINES_CTE}, {_COPIES_BY_MONTH},
{sql.COMMENTS_CTES.replace(sql.WHOLE_BODY_LINK, f"regexp_extract(body, '{SLASHED_LINK.pattern}', 2)")},
dated AS (WITH RECURSIVE {sql.CONVERSATIONS_CTES.replace("depth > 0", "depth > 1")} FROM groups),
groups AS (
    SELECT id[:7] AS month, * REPLACE (id[8:] AS id, component[8:] AS component,
        if(id = component, parent_id, parent_id[8:]) AS parent_id)
    FROM dated QUALIFY rank() OVER (PARTITION BY match_group ORDER BY dated.id[:7] DESC) = 1
), {sql.GROUP_LINES_CTE}
SELECT match_group, month, string_agg(line, chr(10) ORDER BY line) AS payload
FROM group_lines JOIN groups USING (match_group, id) GROUP BY ALL
UNION ALL
SELECT match_group, NULL, payload FROM stored_groups ANTI JOIN groups USING (match_group)"""


def archives_to_target_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the latest archives to graph documents, and return the labelled edges."""
    source = create_archive_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "flow")
    return serve.archives_to_graphs(spark, source, *RECENT, output_dir)


ARCHIVES_TO_TARGET_GRAPHS_SQL = f"""WITH RECURSIVE {sql.TYPED_LINES_CTE},
copies AS (FROM typed WHERE {_IS_RECENT} AND id IS NOT NULL), {sql.COMMENTS_CTES}, {sql.CONVERSATIONS_CTES}
SELECT match_group, coalesce(subreddit, '') AS subreddit, parent_id AS src, id AS dst,
    {sql.LABEL} AS label
FROM (SELECT DISTINCT target AS match_group, id FROM paths) JOIN comments USING (id)"""
