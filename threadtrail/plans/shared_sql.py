"""Shared DuckDB common table expressions (CTEs) used to compose the SQL for each query."""

from threadtrail.schema import COMMENT_SCHEMA, LINKED_COLUMNS

CLEAN_COLUMNS_SQL = "id, parent_id, author, body, score, subreddit, post_id"
LINKED_COLUMNS_SQL = f"{CLEAN_COLUMNS_SQL}, match"

WHOLE_BODY_LINK = r"""regexp_extract(
    body, '^/?r/(\w+)(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$', 1)"""
MENTION = r"regexp_extract(body, '\br/(\w+)', 1)"
MENTION_ANY_CASE = r"lower(regexp_extract(body, '\b[rR]/(\w+)', 1))"

ASCII_LOWERCASE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
IS_ARCHIVE = r"regexp_full_match(file_name, 'RC_\d{4}-(0[1-9]|1[0-2])\.bz2')"
IS_VALID_NAME = r"coalesce(regexp_full_match(target_name, '\w+'), false)"
MONTH = "strftime(make_timestamp(time * 1000000), '%Y-%m')"
JSON_OBJECT_OR_NULL = "CASE WHEN json_valid(line) THEN CASE json_type(line) WHEN 'OBJECT' THEN line END END"

LABEL = r"""concat(
    regexp_replace(author, '[^\x00-\x7F]', '', 'g'), chr(10), score, chr(10),
    regexp_replace(
        array_to_string(list_transform(
            regexp_extract_all(
                trim(regexp_replace(
                    regexp_replace(body, '[^\x00-\x7F]', '', 'g'), '[\t-\r]', ' ', 'g'), ' '),
                '.{1,60}(?: +|$)|.{60}'),
            lambda part: left(regexp_replace(part, ' $', ''), 60)), chr(10)),
        '[^A-Za-z0-9 \n_+():./\[\]]', '', 'g'))"""

# Defines `copies`.
HISTORY_CTE = "copies AS (FROM raw_comments)"

# Requires `copies`. Defines `annotated` (all versions), `latest` (deduplicated by id) and `comments` (in threads).
COMMENTS_CTES = rf"""
annotated AS (
    SELECT id, author, body, score, subreddit, retrieved_on, link_id AS post_id,
        regexp_replace(parent_id, '^t1_', '') AS parent_id,
        CASE WHEN starts_with(copies.parent_id, 't1_') THEN copies.parent_id[4:] END AS reply_to,
        copies.parent_id[:3] IN ('t1_', 't3_') AS in_thread,
        {WHOLE_BODY_LINK} AS match,
        nullif({MENTION}, '') AS target,
        nullif(author, '[deleted]') AS person,
        CASE WHEN regexp_full_match(created_utc, '\d{{1,10}}') THEN created_utc::BIGINT END AS time
    FROM copies
),
latest AS (
    FROM annotated
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) = 1
),
comments AS (FROM latest WHERE in_thread)"""

# Requires `comments`. Defines `rooted`, `paths`, `conversations` and `groups`.
CONVERSATIONS_CTES = f"""
descent AS (
    SELECT id, id AS root_id, 0 AS depth FROM comments WHERE reply_to IS NULL
    UNION ALL
    SELECT c.id, root_id, depth + 1 FROM descent d JOIN comments c ON c.reply_to = d.id
),
rooted AS (FROM comments JOIN descent USING (id)),
paths AS (
    SELECT id AS seed_id, match AS target, id, 0 AS hop, depth, root_id
    FROM rooted WHERE match <> '' AND depth > 0
    UNION ALL
    SELECT seed_id, p.target, reply_to, hop + 1, depth, root_id
    FROM paths p JOIN comments USING (id) WHERE reply_to IS NOT NULL
),
conversations AS (
    SELECT root_id AS component, {LINKED_COLUMNS_SQL}, count(*) OVER (PARTITION BY root_id) AS count
    FROM rooted SEMI JOIN paths USING (id)
),
groups AS (
    FROM (SELECT DISTINCT match AS match_group, component FROM conversations WHERE match <> '')
    JOIN conversations USING (component)
)"""

# Requires `groups`. Defines `group_lines`.
GROUP_LINES_CTE = """
group_lines AS (
    SELECT match_group, id, json_merge_patch('{}', json_object(
        'component', component, 'match_group', match_group, 'id', id, 'parent_id', parent_id,
        'author', author, 'body', body, 'score', score, 'subreddit', subreddit,
        'post_id', post_id, 'match', match, 'count', count))::VARCHAR AS line
    FROM groups
)"""

WITH_COMMENTS = f"WITH RECURSIVE {HISTORY_CTE}, {COMMENTS_CTES}"
WITH_CONVERSATIONS = f"{WITH_COMMENTS}, {CONVERSATIONS_CTES}"

_FIELD_SQL_BY_TYPE = {
    "string": "(object ->> '{0}') AS {0}",
    "boolean": "if(json_type(object, '{0}') = 'BOOLEAN', (object ->> '{0}') = 'true', NULL) AS {0}",
    "int": "try_cast(if(json_type(object, '{0}') LIKE '%INT', object ->> '{0}', NULL) AS INT) AS {0}",
    "bigint": (
        "try_cast(if(json_type(object, '{0}') LIKE '%INT', object ->> '{0}', NULL) AS BIGINT) AS {0}"
    ),
}
_TYPED_FIELDS_SQL = ", ".join(
    _FIELD_SQL_BY_TYPE[f.dataType.simpleString()].format(f.name) for f in COMMENT_SCHEMA
)
RAW_COLUMNS_SQL = ", ".join(COMMENT_SCHEMA.names)

# Defines `typed`: the non-blank archive lines with their `object`, `month` and comment fields.
TYPED_LINES_CTE = rf"""
typed AS (
    SELECT line_id, file_name, file_name[4:10] AS month, object, {_TYPED_FIELDS_SQL}
    FROM (SELECT *, {JSON_OBJECT_OR_NULL} AS object FROM archive_lines WHERE regexp_matches(line, '\S'))
)"""

_TEXT_FIELDS_SQL = ", ".join(
    _FIELD_SQL_BY_TYPE["string"].format(name) for name in LINKED_COLUMNS
)

# Defines `stored_lines` (all lines), `unpacked` (lines with an id) and `stored` (deduplicated by group and id).
STORED_CTES = f"""
stored_lines AS (
    SELECT *, {JSON_OBJECT_OR_NULL} AS object
    FROM (
        SELECT match_group, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT match_group, string_split(payload, chr(10)) AS lines FROM stored_groups)
    )
),
unpacked AS (
    FROM (SELECT match_group, line_no, {_TEXT_FIELDS_SQL} FROM stored_lines) WHERE id IS NOT NULL
),
stored AS (
    FROM unpacked QUALIFY row_number() OVER (PARTITION BY match_group, id ORDER BY line_no DESC) = 1
)"""

# Requires `stored`. Defines `ending` (comments with an acyclic ancestor chain), `chains` and `drawn`.
CHAINS_CTES = """
ending AS (
    SELECT s.match_group, s.id, 0 AS depth
    FROM stored s ANTI JOIN stored p ON p.match_group = s.match_group AND p.id = s.parent_id
    UNION ALL
    SELECT s.match_group, s.id, depth + 1
    FROM ending e JOIN stored s ON s.match_group = e.match_group AND s.parent_id = e.id
),
chains AS (
    SELECT match_group, id AS seed_id, 0 AS hop, id, parent_id, subreddit
    FROM stored JOIN ending USING (match_group, id) WHERE match = match_group AND depth > 0
    UNION ALL
    SELECT s.match_group, seed_id, hop + 1, s.id, s.parent_id, s.subreddit
    FROM chains c JOIN stored s ON s.match_group = c.match_group AND s.id = c.parent_id
),
drawn AS (
    SELECT * REPLACE (coalesce(subreddit, '') AS subreddit, coalesce(parent_id, '') AS parent_id)
    FROM stored SEMI JOIN chains USING (match_group, id)
)"""

WITH_CHAINS = f"WITH RECURSIVE {STORED_CTES}, {CHAINS_CTES}"

# Defines `requested`.
REQUESTED_CTE = f"""
requested AS (
    SELECT target_name AS match_group, count(DISTINCT request_id) AS n_requests
    FROM graph_requests WHERE {IS_VALID_NAME} GROUP BY ALL
)"""
