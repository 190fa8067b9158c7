"""Queries that populate, read and audit the group store."""

from pyspark.sql import DataFrame, SparkSession

from threadtrail.functions.text import ascii_only
from threadtrail.jobs import publish, serve
from threadtrail.operators import chains, payloads, requests
from threadtrail.operators.conversations import group_conversations_by_target
from threadtrail.plans import shared_sql as sql
from threadtrail.plans.inputs import load_comment_history, create_populated_store
from threadtrail.scratch import materialize, new_scratch_path
from threadtrail.sources import tables
from threadtrail.sources.stores import GroupStore


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the conversations by target as a JSON line, for row-oriented consumers."""
    groups = group_conversations_by_target(load_comment_history(spark, data_dir))
    return groups.select(
        "match_group", "id", payloads.serialize_payload_line().alias("line")
    )


ROWS_TO_JSON_SQL = f"{sql.WITH_CONVERSATIONS}, {sql.GROUP_LINES_CTE} FROM group_lines"


def pack_target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each target's conversations to a new store, and read back one payload per target."""
    store = GroupStore(spark, new_scratch_path(spark, "store"))
    publish.publish_groups(
        group_conversations_by_target(load_comment_history(spark, data_dir)), store
    )
    return payloads.assemble_payloads(store.read(), n_lines=payloads.count_lines())


PACK_TARGET_GROUPS_SQL = f"""{sql.WITH_CONVERSATIONS}, {sql.GROUP_LINES_CTE}
SELECT match_group, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line) AS payload
FROM group_lines GROUP BY ALL"""


def page_target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each target's payload into 100-line pages, to support payloads too large for one value."""
    chunks = payloads.to_payload_chunks(
        group_conversations_by_target(load_comment_history(spark, data_dir))
    )
    return payloads.paginate(materialize(chunks), page_size=100)


PAGE_TARGET_GROUPS_SQL = f"""{sql.WITH_CONVERSATIONS}, {sql.GROUP_LINES_CTE}
SELECT match_group, page, string_agg(line, chr(10) ORDER BY line) AS payload
FROM (
    SELECT *, (row_number() OVER (PARTITION BY match_group ORDER BY line) + 99) // 100 AS page
    FROM group_lines
) GROUP BY ALL"""


def unpack_stored_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all stored payloads into a table of comments, one row per valid line."""
    comments = payloads.parse_payloads(tables.stored_groups(spark, data_dir))
    return comments.withColumn("ascii_body", ascii_only("body"))


UNPACK_STORED_GROUPS_SQL = rf"""WITH {sql.STORED_CTES}
SELECT *, regexp_replace(body, '[^\x00-\x7F]', '', 'g') AS ascii_body FROM unpacked"""


def lookup_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored payload for each valid requested target name."""
    request_counts = materialize(
        requests.count_requests_by_name(tables.graph_requests(spark, data_dir))
    )
    return request_counts.join(
        create_populated_store(spark, data_dir).payloads(request_counts), "match_group"
    )


LOOKUP_GROUPS_SQL = (
    f"WITH {sql.REQUESTED_CTE} FROM requested JOIN stored_groups USING (match_group)"
)


def suggest_stored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stored name, by fuzzy matching, for each requested name missing from the store."""
    requests_df = tables.graph_requests(spark, data_dir)
    groups_df = tables.stored_groups(spark, data_dir)
    return requests.suggest_stored_names(requests_df, groups_df)


SUGGEST_STORED_NAMES_SQL = f"""WITH {sql.REQUESTED_CTE},
names AS (
    SELECT match_group AS name, translate(match_group, {sql.ASCII_LOWERCASE_ARGS}) AS folded,
        coalesce(n_requests, 0) AS n, payload IS NOT NULL AS is_stored
    FROM requested FULL JOIN stored_groups USING (match_group)
)
SELECT a.name AS target_name, a.n AS n_requests,
    CASE WHEN s.folded = a.folded THEN 'case' WHEN s.is_stored THEN 'typo' ELSE 'unknown' END
        AS status,
    s.name AS suggestion
FROM names a LEFT JOIN names s ON s.is_stored AND levenshtein(a.folded, s.folded) <= 1
WHERE NOT a.is_stored
QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY status, s.n DESC, s.name) = 1"""


def fill_missing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the requested groups that are missing from the store."""
    requests_df = tables.graph_requests(spark, data_dir)
    store = create_populated_store(spark, data_dir)
    return publish.fill_missing_groups(
        load_comment_history(spark, data_dir), requests_df, store.path
    )


FILL_MISSING_GROUPS_SQL = f"""{sql.WITH_CONVERSATIONS}, {sql.REQUESTED_CTE}
SELECT match_group, n_requests, count(DISTINCT component) AS n_conversations,
    count(id) AS n_lines, count(id) > 0 AS inserted
FROM requested ANTI JOIN stored_groups USING (match_group) LEFT JOIN groups USING (match_group)
GROUP BY ALL"""


def audit_stored_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored group for malformed lines, duplicate ids, missing fields, missing parents and cycles."""
    return chains.audit_groups(tables.stored_groups(spark, data_dir))


AUDIT_STORED_GROUPS_SQL = f"""{sql.WITH_CHAINS},
lines AS (
    SELECT match_group, count(*) FILTER (line <> '' AND (object ->> 'id') IS NULL) AS n_unreadable,
        count(object ->> 'id') - count(DISTINCT object ->> 'id') AS n_replaced
    FROM stored_lines GROUP BY match_group
)
SELECT l.match_group, count(s.id) AS n_comments, n_unreadable, n_replaced,
    count(s.id) - count(s.parent_id || s.author || s.body || s.score || s.subreddit || s.match)
        AS n_incomplete,
    count(*) FILTER (e.depth = 0 AND NOT starts_with(s.parent_id, 't3_')) AS n_dangling,
    count(s.id) - count(e.id) AS n_looping,
    n_comments > 0 AND n_unreadable + n_replaced + n_incomplete + n_dangling + n_looping = 0
        AS healthy
FROM lines l
LEFT JOIN stored s ON s.match_group = l.match_group
LEFT JOIN ending e ON e.match_group = s.match_group AND e.id = s.id
GROUP BY l.match_group, n_unreadable, n_replaced"""


def target_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first 1000 stored targets as a JSON list for the search box, and read it back."""
    path = new_scratch_path(spark, "catalog")
    serve.write_catalog(tables.stored_groups(spark, data_dir), path)
    return serve.read_catalog(spark, path)


TARGET_CATALOG_SQL = """
SELECT (row_number() OVER (ORDER BY match_group) - 1)::INT AS id, match_group AS text,
    '/r/' || match_group AS display
FROM stored_groups QUALIFY id < 1000"""
