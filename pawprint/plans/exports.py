"""Export-file jobs: parse raw export lines into records and combine them with the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import audience as aud
from pawprint.operators import terms as tm
from pawprint.operators.labeling import label_comments
from pawprint.plans.common import labeled
from pawprint.sources.csv_export import parse_export_lines
from pawprint.sources.csv_files import read_numbered_lines
from pawprint.sources.sinks import publish_table, read_published
from pawprint.sources.tables import read_table
from pawprint.workspace import job_folder


def csv_export_parse(spark: SparkSession, root: str) -> DataFrame:
    """Records of the raw export lines with their status."""
    return parse_export_lines(read_table(spark, root, "csv_lines"))


def write_csv_export_parse(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes parsed records, quarantines records that are not 'ok', reports counts by status.

    Returns the parsed records table as written; the status report is its own table.
    """
    parsed = csv_export_parse(spark, root).persist()
    try:
        base = job_folder(spark, "export_records", out_dir)
        publish_table(parsed, base)
        written = read_published(spark, base)
        publish_table(written.where(F.col("status") != "ok"), job_folder(spark, "export_quarantine", out_dir))
        publish_table(written.groupBy("status").agg(F.count(F.lit(1)).alias("n_records")),
                      job_folder(spark, "export_status_counts", out_dir))
        return written
    finally:
        parsed.unpersist()


def comment_sources_union(spark: SparkSession, root: str) -> DataFrame:
    """Feed comments with text and well-formed export records in one table, duplicates kept."""
    feed = labeled(spark, root, ("creator_name", "userid", "comment")).select(
        F.lit("feed").alias("source"), F.col("comment_id").alias("source_id"), F.lit(None).cast("int").alias("line_no"),
        "creator_name", "userid", "comment",
    )
    export = csv_export_parse(spark, root).where((F.col("status") == "ok") & F.col("comment").isNotNull()).select(
        F.lit("csv").alias("source"), F.col("file_id").alias("source_id"), F.col("first_line_no").alias("line_no"),
        "creator_name", "userid", "comment",
    )
    return feed.unionByName(export)


def owner_report_from_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """From the comment CSV files at ``path`` to who owns a pet, what owners write about and whom they watch.

    Returns one long table (answer, name, n): 'users' and 'owners' are the numbers of distinct commenters and of
    those with an owner comment in any file; 'term' counts the terms of owner comments; 'creator' counts the
    distinct owners among a channel's commenters. Records are parsed once and published, the malformed ones in a
    table of their own; they and records without a comment count nowhere.
    """
    base = job_folder(spark, "csv_report_records", out_dir)
    records = spark.read.parquet(publish_table(parse_export_lines(read_numbered_lines(spark, path)), base))
    publish_table(records.where(F.col("status") != "ok"), job_folder(spark, "csv_report_quarantine", out_dir))
    comments = label_comments(records.where((F.col("status") == "ok") & F.col("comment").isNotNull()))
    numbers = aud.owner_share(comments).select(F.inline(F.array(*[
        F.struct(F.lit(answer).alias("answer"), F.lit(None).cast("string").alias("name"), F.col(n).alias("n"))
        for answer, n in (("users", "n_users"), ("owners", "n_owners"))])))
    terms = tm.term_counts(tm.with_terms(comments.where(F.col("label") == 1)))
    creators = aud.key_owner_audience(comments).where(F.col("n_owners") > 0)
    return (numbers
            .unionByName(terms.select(F.lit("term").alias("answer"), F.col("term").alias("name"), "n"))
            .unionByName(creators.select(F.lit("creator").alias("answer"), F.col("creator_name").alias("name"),
                                         F.col("n_owners").alias("n"))))
