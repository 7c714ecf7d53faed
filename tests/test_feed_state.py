"""Feed layouts, comment history and survey agreement on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
from pawprint.operators.feed import comment_history, latest_versions
from pawprint.operators.quality import late_arrival_report
from pawprint.operators.survey import model_survey_agreement
from pawprint.plans import feed, streams
from pawprint.sources.tables import COMMENT_LOG_SCHEMA, read_comment_log
from tests.helpers import rows_of


def at(hour):
    return dt.datetime(2020, 1, 1, hour)


def log_rows(spark, rows):
    """A feed from (comment_id, hour of arrival, text, deleted)."""
    full = [{"comment_id": c, "video_id": "v", "creator_name": "A", "userid": "1", "comment": t, "posted_at": at(0),
             "ingested_at": at(h), "is_deleted": d} for c, h, t, d in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in COMMENT_LOG_SCHEMA) for r in full], COMMENT_LOG_SCHEMA)


def test_stream_reads_a_folder_of_part_files(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    read_comment_log(spark, root).repartition(3).write.parquet(f"{tmp_path}/comment_log.parquet")
    base = f"{tmp_path}/state"
    current = streams.comment_upsert_stream(spark, str(tmp_path), base=base)
    expected = rows_of(feed.comment_feed_current(spark, root).drop("n_versions"))
    assert rows_of(current) == expected and expected


def test_history_of_edits_and_deletions(spark):
    log = log_rows(spark, [(1, 1, "a", False), (1, 1, "a", False), (1, 3, "b", False), (1, 5, None, True),
                           (1, 7, "c", False), (2, 2, None, False)])
    got = sorted((r.comment_id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.comment)
                 for r in comment_history(log).collect())
    assert got == [(1, 1, 3, "a"), (1, 3, 5, "b"), (1, 7, None, "c"), (2, 2, None, None)]
    counts = {r.comment_id: r.n_versions for r in latest_versions(log, with_version_count=True).collect()}
    assert counts == {1: 4, 2: 1}


def test_survey_agreement_counts_users(spark):
    scored = spark.createDataFrame([("m", "1", 1.0), ("m", "1", 0.0), ("m", " 2", 0.0), ("m", "3", 1.0), ("m", "x", 1.0),
                                    ("m", "4", 1.0)], "model_name string, userid string, prediction double")
    stated = spark.createDataFrame([(1, True), (2, True), (3, False), (4, None)], "user_id long, owner boolean")
    assert rows_of(model_survey_agreement(scored, stated)) == [("m", 1, 1, 1, 0, 0.5, 0.5)]


def test_late_arrivals_of_an_empty_feed(spark):
    rows = late_arrival_report(log_rows(spark, [])).collect()
    assert len(rows) == 5 and all(r.n_comments == 0 and r.share is None for r in rows)
