"""Stream jobs end equal to the batch jobs, also when stopped after a batch and resumed."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawprint.plans import audience, feed, streams
from pawprint.sources.tables import COMMENT_LOG_SCHEMA, read_comment_log
from pawprint.streaming import feed_stream
from pawprint.streaming.feed_stream import FollowedAudience, FollowedTable, summed_changes
from pawprint.workspace import checkpoint_root
from tests.helpers import rows_of


def split_feed(spark, root, folder, parts=3):
    """Writes the feed in shuffled order as several files, so it arrives over several batches."""
    log = read_comment_log(spark, root).withColumn("_p", F.pmod(F.xxhash64("comment_id", "ingested_at"), F.lit(parts)))
    for p in range(parts):
        log.where(F.col("_p") == p).drop("_p").orderBy(F.rand(p)).coalesce(1).write.parquet(f"{folder}/part{p}")
    # One folder with the files side by side, named like the feed table.
    import glob
    import os
    import shutil

    flat = f"{folder}/flat"
    os.makedirs(flat)
    for p in range(parts):
        for i, f in enumerate(sorted(glob.glob(f"{folder}/part{p}/*.parquet"))):
            shutil.copy(f, f"{flat}/comment_log-{p}-{i}.parquet")
    return flat


def test_resume_after_stop(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    flat = split_feed(spark, root, str(tmp_path))
    base = f"{checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    opts = dict(file_glob="comment_log-*.parquet", max_files_per_trigger=1)
    first = streams.stream_creator_owner_audience(spark, flat, base=base, once=True, **opts)
    assert first.count() > 0
    final = streams.stream_creator_owner_audience(spark, flat, base=base, **opts)
    assert rows_of(final) == rows_of(audience.creator_owner_audience(spark, root))


def test_all_stream_tables_equal_batch(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    flat = split_feed(spark, root, str(tmp_path))
    opts = dict(file_glob="comment_log-*.parquet", max_files_per_trigger=1)
    cur = streams.comment_upsert_stream(spark, flat, **opts)
    assert rows_of(cur) == rows_of(feed.comment_feed_current(spark, root).drop("n_versions"))
    labels = streams.stream_keyword_label(spark, flat, **opts)
    assert rows_of(labels) == rows_of(audience.keyword_labels(spark, root))
    daily = rows_of(streams.stream_daily_owner_comments(spark, flat, **opts))
    assert sum(r[1] for r in daily) == labels.count()


def feed_row(comment_id, user, hour, text, creator="A", deleted=False):
    at = dt.datetime(2020, 1, 1)
    return (comment_id, "v", creator, user, text, at, at + dt.timedelta(hours=hour), deleted)


def follow_batches(spark, folder, job, batches):
    """The table after each batch of made-up feed rows, written as one more file of the feed."""
    found = []
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, COMMENT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/comment_log.parquet")
        found.append(rows_of(job(spark, folder, base=f"{folder}/table")))
    return found


EDITS = [
    [feed_row(1, "u", 1, "my dog"), feed_row(2, "u", 1, "hello", "B"), feed_row(3, None, 1, "hi"), feed_row(4, None, 1, "hi", None)],
    [feed_row(1, "u", 3, "my car")],  # no owner any more, also on B
    [feed_row(1, "u", 2, "my dog")],  # older than what is known
    [feed_row(3, None, 4, "cat"), feed_row(2, "u", 4, None, "B", True), feed_row(5, "w", 4, None)],
]


def test_edits_take_back_what_a_comment_counted_before(spark, tmp_path):
    tables = follow_batches(spark, str(tmp_path), streams.stream_creator_owner_audience, EDITS)
    assert tables[0] == [("A", 2, 1), ("B", 1, 1), (None, 1, 0)]
    assert tables[1] == tables[2] == [("A", 2, 0), ("B", 1, 0), (None, 1, 0)]
    assert tables[3] == [("A", 2, 1), (None, 1, 1)]


def test_merged_folders_replace_earlier_changes(spark, tmp_path):
    table = FollowedTable(str(tmp_path), summed_changes, merge_every=2)
    for batch_id in [0, 1, 1, 2]:  # the second batch is run again, as after a failure
        table.write_batch(spark.createDataFrame([("a", 1), ("b", batch_id)], "key string, n long"), batch_id)
    assert [f[len(str(tmp_path)):] for f in table.folders(spark)] == ["/merged/v=000000000000001", "/changes/v=000000000000002"]
    assert rows_of(table.read(spark, StructType.fromDDL("key string, n long"))) == [("a", 3), ("b", 3)]


def test_an_empty_feed_gives_empty_tables(spark, tmp_path):
    for job in (streams.stream_daily_owner_comments, streams.stream_keyword_label):
        assert follow_batches(spark, f"{tmp_path}/{job.__name__}", job, [[]]) == [[]]


def test_counts_equal_the_batch_job_after_each_batch_of_random_edits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(FollowedTable.__init__, "__defaults__", (2,))  # merges every second batch
    rng = random.Random(8)  # made-up comments that change their text, user and channel, in any order of arrival
    for i in range(5):
        rows = {(c, h): feed_row(c, rng.choice(["u", "v", "w", None]), h, rng.choice(["my dog", "hi", None]),
                                 rng.choice(["A", "B", None]), rng.random() < 0.2)
                for c, h in ((rng.randrange(12), rng.randrange(9) * 5 + i) for _ in range(10))}
        table = follow_batches(spark, str(tmp_path), streams.stream_creator_owner_audience, [list(rows.values())])[0]
        assert table == rows_of(audience.creator_owner_audience(spark, str(tmp_path)))


def test_a_batch_that_is_run_again_counts_once(spark, tmp_path):
    table = FollowedAudience(str(tmp_path))
    columns = "comment_id long, ingested_at timestamp, counted boolean, key string, userid string, owner int"
    at = dt.datetime(2020, 1, 1)
    batches = [[(1, at, True, "A", "u", 1), (2, at, True, "B", "u", 0)], [(1, at + dt.timedelta(1), True, "B", "u", 0)]]
    for batch_id in (0, 0, 1, 1):
        table.write_batch(spark.createDataFrame(batches[batch_id], columns), batch_id)
    counts = table.counts.read(spark, StructType.fromDDL(feed_stream.KEY_CHANGE))
    assert rows_of(counts) == [("A", 0, 0, 0, 0), ("B", 2, 0, 1, 0)]


def test_a_batch_is_counted_without_python_workers(spark):
    comments = spark.range(10).selectExpr("id AS comment_id", "current_timestamp() AS ingested_at", "true AS counted",
                                          "'A' AS key", "string(id % 3) AS userid", "1 AS owner")
    changed = feed_stream.comment_changes(comments, comments)
    plan = feed_stream.user_changes(changed, changed)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_a_comment_that_moves_to_another_day_is_counted_there(spark, tmp_path):
    row = list(feed_row(1, "u", 30, "my dog"))
    row[5] += dt.timedelta(days=1)  # posted_at
    batches = [[feed_row(1, "u", 1, "my dog"), feed_row(2, "u", 1, "hi"), feed_row(3, None, 1, "hi")], [tuple(row)]]
    tables = follow_batches(spark, str(tmp_path), streams.stream_daily_owner_comments, batches)
    first, second = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    assert tables == [[(first, 3, 1, 2)], [(first, 2, 0, 2), (second, 1, 1, 1)]]
