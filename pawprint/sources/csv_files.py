"""Reading comment export files with Spark's CSV reader.

The files have a header ``creator_name,userid,comment`` and are read with a declared schema
of three strings. Spark's default CSV options split files across tasks but misread doubled
quotes and quoted line breaks; ``multi_line=True`` reads RFC 4180 quoting correctly (a file is
then read by one task). For files of any size, :func:`read_numbered_lines` reads them in splits and numbers
their lines, and :mod:`pawprint.sources.csv_export` puts the records together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pawprint.workspace import fresh_folder

COMMENT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("creator_name", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("comment", T.StringType()),
    ]
)


def read_comment_csv(spark: SparkSession, path: str, multi_line: bool = False, **options) -> DataFrame:
    """Comment records of the CSV file(s) at ``path``; extra ``options`` go to the reader."""
    reader = spark.read.schema(COMMENT_CSV_SCHEMA).option("header", True)
    if multi_line:
        reader = reader.option("multiLine", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path``: file_id (the file's path), line_no (from 1) and line.

    A file is read in splits by many tasks. A line's number is its place in its split, plus the lines of
    the file's earlier splits: those are counted first and stored, one row per split. Lines end
    with a line feed; a carriage return before it stays.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    # Both passes read the same splits in the same order, so the ids of a split's lines agree and have no gaps.
    lines = files.select(F.col("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("split"),
                         F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_id").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file_id", "split").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    folder = fresh_folder(spark, "file-splits")
    counts.select("file_id", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")
                  ).write.parquet(folder)
    return lines.join(spark.read.parquet(folder), ["file_id", "split"]).select(
        "file_id", (F.col("id") + F.col("shift")).alias("line_no"), "line")
