"""Data quality checks on raw archive lines (``line_id``, ``file_name``, ``line``) before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from threadtrail.functions import fields, json_lines
from threadtrail.operators.sizing import repartition_if_few_splits
from threadtrail.operators.skew import salted_join
from threadtrail.schema import COMMENT_SCHEMA, build_string_schema
from threadtrail.scratch import materialize
from threadtrail.sources.archives import (
    extract_archive_month,
    archive_name,
    month_range,
)

_NON_STRING_FIELDS = sorted(
    field.name for field in COMMENT_SCHEMA if field.dataType != StringType()
)


def _find_mistyped_fields() -> Column:
    """List the fields that are non-null as strings but null when parsed as their declared type."""
    mistyped = [
        F.when(F.col("given")[name].isNotNull() & F.col("comment")[name].isNull(), name)
        for name in _NON_STRING_FIELDS
    ]
    return F.concat_ws(",", *mistyped)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each non-blank line with its parsed ``comment`` and first rejection ``reason``, if any.

    The reasons are ``stray_file``, ``malformed``, ``no_id``, ``bad_type`` (with the offending
    ``bad_fields``) and ``bad_parent``.
    """
    non_blank = repartition_if_few_splits(
        lines.filter(~json_lines.is_blank("line")), "line_id"
    )
    parsed = non_blank.withColumns(
        {
            "comment": json_lines.parse_object("line", COMMENT_SCHEMA),
            "given": F.from_json("line", build_string_schema(*_NON_STRING_FIELDS)),
        }
    )
    reason = (
        F.when(extract_archive_month().isNull(), "stray_file")
        .when(F.col("comment").isNull(), "malformed")
        .when(F.col("comment.id").isNull(), "no_id")
        .when(_find_mistyped_fields() != "", "bad_type")
        .when(~fields.is_comment_or_post_id("comment.parent_id"), "bad_parent")
    )
    validated = parsed.withColumn("reason", reason)
    bad_fields = F.when(F.col("reason") == "bad_type", _find_mistyped_fields())
    return validated.withColumn("bad_fields", bad_fields).drop("given")


def check_month_coverage(
    lines: DataFrame, first_month: str, end_month: str
) -> DataFrame:
    """Report archive presence and record counts for each month in a half-open range."""
    months = month_range(first_month, end_month)
    in_range = lines.filter(
        F.col("file_name").isin([archive_name(month) for month in months])
    )
    parsed = repartition_if_few_splits(in_range, "line_id").select(
        extract_archive_month().alias("month"),
        (~json_lines.is_blank("line")).alias("filled"),
        json_lines.parse_object("line", build_string_schema("id", "created_utc")).alias(
            "comment"
        ),
    )
    created_month = fields.utc_month(fields.epoch_seconds("comment.created_utc"))
    monthly_stats = parsed.groupBy("month").agg(
        F.lit(True).alias("present"),
        F.count_if("filled").alias("n_lines"),
        F.count_if(F.col("filled") & F.col("comment").isNull()).alias("n_malformed"),
        F.count_distinct("comment.id").alias("n_ids"),
        F.count_if(created_month != F.col("month")).alias("n_misfiled"),
    )
    expected_months = lines.sparkSession.tvf.explode(
        F.lit(months).cast("array<string>")
    ).toDF("month")
    return expected_months.join(monthly_stats, "month", "left").fillna(0).fillna(False)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count how often each top-level field occurs with each JSON type, per file.

    Lines are pre-aggregated by schema. A file has few distinct schemas, so few rows need to be exploded.
    """
    line_schema = F.when(json_lines.is_object("line"), json_lines.field_types("line"))
    by_schema = repartition_if_few_splits(lines, "line_id").groupBy(
        "file_name", line_schema.alias("shape")
    )
    schema_col = F.col("shape")
    schema_counts = materialize(by_schema.agg(F.count("*").alias("n"))).filter(
        schema_col.isNotNull()
    )
    later_fields = F.slice(
        schema_col["field"], F.col("place") + 2, F.array_size(schema_col)
    )
    field_counts = (
        schema_counts.select("*", F.posexplode(schema_col).alias("place", "entry"))
        .filter(~F.array_contains(later_fields, F.col("entry.field")))
        .groupBy("file_name", "entry.field", "entry.json_type")
        .agg(F.sum("n").alias("n_lines"))
    )
    file_totals = schema_counts.groupBy("file_name").agg(F.sum("n").alias("n_objects"))
    declared_types = F.map_from_arrays(
        F.lit(COMMENT_SCHEMA.names),
        F.lit([f.dataType.simpleString() for f in COMMENT_SCHEMA]),
    )
    return salted_join(field_counts, file_totals, ["file_name"]).select(
        *field_counts.columns,
        (F.col("n_lines") / F.col("n_objects")).alias("share"),
        F.try_element_at(declared_types, F.col("field")).alias("declared_type"),
    )
