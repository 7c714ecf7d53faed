"""Input tables and their declared schemas.

Every job reads its inputs with a declared schema, so a drifted file fails at the scan
instead of silently changing column types further down the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMENT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("video_id", T.StringType()),
        T.StructField("creator_name", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("is_deleted", T.BooleanType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CREATOR_PROFILES_SCHEMA = T.StructType(
    [
        T.StructField("creator_name", T.StringType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("subscribers", T.LongType()),
        T.StructField("joined_on", T.DateType()),
    ]
)

OWNER_SURVEY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("responded_at", T.TimestampType()),
        T.StructField("owns_dog", T.BooleanType()),
        T.StructField("owns_cat", T.BooleanType()),
        T.StructField("pets_count", T.IntegerType()),
    ]
)

WORD_VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("comment_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "comment_log": COMMENT_LOG_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "creator_profiles": CREATOR_PROFILES_SCHEMA,
    "owner_survey": OWNER_SURVEY_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_comment_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw comment feed of folder ``root``."""
    return read_table(spark, root, "comment_log")
