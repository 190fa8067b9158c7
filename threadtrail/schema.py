"""Input schemas and column lists for the main outputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_nullable_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_string_schema(*names: str) -> StructType:
    """Build a schema with a nullable string field for each name."""
    return _build_nullable_schema(**dict.fromkeys(names, StringType()))


# Comment fields in the monthly dumps: id first, then the rest in alphabetical order.
COMMENT_SCHEMA = _build_nullable_schema(
    id=StringType(),
    archived=BooleanType(),
    author=StringType(),
    author_flair_css_class=StringType(),
    author_flair_text=StringType(),
    body=StringType(),
    controversiality=IntegerType(),
    created_utc=StringType(),
    distinguished=StringType(),
    downs=IntegerType(),
    edited=StringType(),
    gilded=IntegerType(),
    link_id=StringType(),
    name=StringType(),
    parent_id=StringType(),
    retrieved_on=LongType(),
    score=IntegerType(),
    score_hidden=BooleanType(),
    subreddit=StringType(),
    subreddit_id=StringType(),
    ups=IntegerType(),
)

ARCHIVE_LINE_SCHEMA = _build_nullable_schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
STORED_GROUP_SCHEMA = build_string_schema("match_group", "payload")
REQUEST_SCHEMA = _build_nullable_schema(
    request_id=LongType(), requested_at=TimestampNTZType(), target_name=StringType()
)
OPINION_SCHEMA = _build_nullable_schema(
    comment_id=LongType(),
    reply_to=LongType(),
    author=StringType(),
    subreddit=StringType(),
    created_at=TimestampNTZType(),
    body=StringType(),
    score=IntegerType(),
)
RATING_SCHEMA = _build_nullable_schema(
    rating_id=LongType(),
    comment_id=LongType(),
    rater=StringType(),
    rated_at=TimestampNTZType(),
    rating=IntegerType(),
)

CLEAN_COLUMNS = ("id", "parent_id", "author", "body", "score", "subreddit", "post_id")
LINKED_COLUMNS = (*CLEAN_COLUMNS, "match")
CONVERSATION_COLUMNS = ("component", *LINKED_COLUMNS, "count")
GROUP_COLUMNS = ("match_group", *CONVERSATION_COLUMNS)
