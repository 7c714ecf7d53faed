"""Tables that are kept current while the comment feed is read as a stream.

An older copy of a comment that arrives late changes nothing: Spark's state store remembers the latest row of each
comment, or, where comments are counted, the batch is joined with the stored ones. What a batch changes is written as
one small folder per batch; a table is the merged rows of these folders. Spark re-runs a batch that failed from the
same state and under the same number, which overwrites the same folder with the same rows: together with the source
offsets in the checkpoint folder this gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pawprint.sources.sinks import committed_versions, is_folder
from pawprint.sources.tables import COMMENT_LOG_SCHEMA

FEED_TABLE = "comment_log.parquet"
#: After so many batches, the changes up to then are merged into one folder.
MERGE_EVERY = 100
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps state on local disk and in the checkpoint folder, so it may outgrow the executors' memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

KEY_CHANGE = "key string, n_comments long, n_owner_comments long, n_users long, n_owners long"


def read_feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table of ``feed_dir`` as a stream, be it one file or a folder of part files.

    With ``file_glob``, the files in ``feed_dir`` whose names match it instead. A missing table is an error.
    """
    reader = spark.readStream.schema(COMMENT_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{feed_dir.rstrip('/')}/{FEED_TABLE}"
    if file_glob is None and is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob or FEED_TABLE).parquet(feed_dir)


def latest_comments(rows: DataFrame) -> DataFrame:
    """The latest row of each comment, of comment_id, ingested_at, counted, key, userid and owner."""
    carried = F.struct("ingested_at", "counted", "key", "userid", "owner")
    return rows.groupBy("comment_id").agg(F.max_by(carried, "ingested_at").alias("c")).select("comment_id", "c.*")


def comment_changes(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Takes back what the comments of a batch added to the counts before and adds what they add now.

    ``batch`` has one row per comment, ``earlier`` any number of rows of earlier batches. Returns the change in
    n_comments and n_owner_comments per userid and key.
    """
    known = latest_comments(earlier.join(batch.select("comment_id"), "comment_id", "left_semi"))
    known = known.select("comment_id", F.struct("ingested_at", "counted", "key", "userid", "owner").alias("old"))
    newer = batch.join(known, "comment_id", "left").where("old IS NULL OR ingested_at > old.ingested_at")
    added = F.struct("counted", "key", "userid", "owner", F.lit(1).alias("sign"))
    taken = F.struct(*[f"old.{c}" for c in ("counted", "key", "userid", "owner")], F.lit(-1).alias("sign"))
    signed = newer.select(F.inline(F.array(added, taken))).where("counted")
    return summed_users(signed.select("userid", "key", F.col("sign").cast("long").alias("n_comments"),
                                      (F.col("sign") * F.col("owner")).cast("long").alias("n_owner_comments")))


def summed_users(changes: DataFrame) -> DataFrame:
    """Comments and owner comments per userid and key, without those that have none or did not change."""
    return changes.groupBy("userid", "key").agg(
        F.sum("n_comments").alias("n_comments"), F.sum("n_owner_comments").alias("n_owner_comments")).where(
        "n_comments != 0 OR n_owner_comments != 0")


def user_changes(changed: DataFrame, earlier: DataFrame) -> DataFrame:
    """What the changed comments of users change in the counts of each key, from rows as of ``summed_users``.

    A user who becomes an owner, or stops being one, changes the owners of every key that the user has comments
    on, not just of those in ``changed``; so all ``earlier`` rows of these users are read.
    """
    touched = changed.select(F.col("userid").alias("u")).distinct()
    known = earlier.join(touched, F.col("userid").eqNullSafe(F.col("u")), "left_semi")
    none = F.lit(0).cast("long")
    rows = changed.select("userid", "key", "n_comments", "n_owner_comments", none.alias("had"), none.alias("owned")).unionAll(
        known.select("userid", "key", none, none, "n_comments", "n_owner_comments"))
    sums = rows.groupBy("userid", "key").agg(*[F.sum(c).alias(c) for c in ("n_comments", "n_owner_comments", "had", "owned")])
    user = Window.partitionBy("userid")  # a row per key
    sums = sums.withColumns({"was_owner": F.sum("owned").over(user) > 0,
                             "is_owner": F.sum(F.col("owned") + F.col("n_owner_comments")).over(user) > 0})
    had, has = F.col("had") > 0, F.col("had") + F.col("n_comments") > 0
    step = lambda after, before: after.cast("long") - before.cast("long")
    return sums.select("key", "n_comments", "n_owner_comments", step(has, had).alias("n_users"),
                       step(has & F.col("is_owner"), had & F.col("was_owner")).alias("n_owners")).where(
        "n_comments != 0 OR n_owner_comments != 0 OR n_users != 0 OR n_owners != 0")


def summed_changes(changes: DataFrame) -> DataFrame:
    """One row of changes per key."""
    names = [c for c in changes.columns if c != "key"]
    return changes.groupBy("key").agg(*[F.sum(c).alias(c) for c in names])


class FollowedTable:
    """A table stored as the changes of each batch below ``base``.

    ``merge`` makes one row per key of many, and may be applied again to what it returned. Every
    MERGE_EVERY batches all earlier changes are merged into one folder of ``merged``; folders with lower
    numbers are not read any more, and only those may be removed.
    """

    def __init__(self, base: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.base, self.merge, self.merge_every = base.rstrip("/"), merge, merge_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Stores what a batch changed and returns it as stored; the foreachBatch function of the stream."""
        spark, version = batch.sparkSession, f"v={batch_id:015d}"
        stored = f"{self.base}/changes/{version}"
        self.merge(batch).write.mode("overwrite").parquet(stored)
        if (batch_id + 1) % self.merge_every == 0:
            rows = spark.read.parquet(*self.folders(spark, before=version), stored)
            self.merge(rows).write.mode("overwrite").parquet(f"{self.base}/merged/{version}")
        return spark.read.schema(batch.schema).parquet(stored)

    def folders(self, spark: SparkSession, before: str | None = None) -> list[str]:
        """The folders that make up the table, or did before a version: the last merged one and later changes."""
        merged, changes = ([v for v in committed_versions(spark, f"{self.base}/{kind}") if before is None or v < before]
                           for kind in ("merged", "changes"))
        later = [v for v in changes if not merged or v > merged[-1]]
        return [f"{self.base}/merged/{v}" for v in merged[-1:]] + [f"{self.base}/changes/{v}" for v in later]

    def earlier(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows of all batches before ``batch_id``, not merged, with the columns of ``batch``."""
        folders = self.folders(batch.sparkSession, before=f"v={batch_id:015d}")
        return batch.sparkSession.read.schema(batch.schema).parquet(*folders) if folders else batch.limit(0)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The current table, one row per key; empty before the first batch. ``schema`` is that of the changes."""
        folders = self.folders(spark)
        return self.merge(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))


class FollowedAudience:
    """Counts per key below ``base``, kept current from comment_id, ingested_at, counted, key, userid and owner.

    ``key`` is what is counted by, ``counted`` whether this version of the comment counts at all and ``owner``
    1 for an owner's comment. The counts are the current comments, owner comments, distinct users and distinct
    owners (users with an owner's comment under any key). A null key or user is one key or user.

    Beside the counts stand two tables that tell what a comment and a user added to them before. A batch reads
    their rows of its own comments and users, and writes only what it changes.
    """

    def __init__(self, base: str):
        self.comments = FollowedTable(f"{base}/comments", latest_comments)
        self.users = FollowedTable(f"{base}/users", summed_users)
        self.counts = FollowedTable(base, summed_changes)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Brings the three tables up to date; the foreachBatch function of the stream."""
        comments = self.comments.write_batch(batch, batch_id)
        changed = self.users.write_batch(comment_changes(comments, self.comments.earlier(comments, batch_id)), batch_id)
        self.counts.write_batch(user_changes(changed, self.users.earlier(changed, batch_id)), batch_id)


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB; the session's own setting returns afterwards."""
    own = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, own)


def run_stream(writer: DataStreamWriter, checkpoint: str, once: bool) -> None:
    """Processes everything that the stream has now (or one batch if ``once``), from where ``checkpoint`` stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    with state_on_disk(SparkSession.active()):
        query = (writer.trigger(once=True) if once else writer.trigger(availableNow=True)).start()
    query.awaitTermination()


def follow(changes: DataFrame, table: FollowedTable, output_mode: str, once: bool = False) -> DataFrame:
    """Brings ``table`` up to date with a stream of its changes and returns its rows.

    Progress and state live in ``<base>/checkpoint``; calling again with the same base resumes where the
    last run stopped.
    """
    run_stream(changes.writeStream.outputMode(output_mode).foreachBatch(table.write_batch), f"{table.base}/checkpoint", once)
    return table.read(changes.sparkSession, changes.schema)


def follow_audience(labeled: DataFrame, base: str, once: bool = False) -> DataFrame:
    """Brings the counts below ``base`` up to date with a stream of labeled comments and returns them."""
    table = FollowedAudience(base)
    run_stream(labeled.writeStream.foreachBatch(table.write_batch), f"{base}/checkpoint", once)
    return table.counts.read(labeled.sparkSession, StructType.fromDDL(KEY_CHANGE))
