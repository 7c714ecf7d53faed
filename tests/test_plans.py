"""Physical-plan invariants: JVM-only execution, pruned scans and map-side combining."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pawprint.plans import audience, evaluation, exports, feed, models, terms


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = {
    "creator_owner_audience": audience.creator_owner_audience,
    "owner_share": audience.owner_share,
    "owner_term_counts": terms.owner_term_counts,
    "comment_feed_current": feed.comment_feed_current,
    "feed_delivery_report": feed.feed_delivery_report,
    "comment_embeddings": models.comment_embeddings,
    "confusion_counts": evaluation.confusion_counts,
    "csv_export_parse": exports.csv_export_parse,
    "creator_owner_retention": audience.creator_owner_retention,
    "owner_churn_by_month": audience.owner_churn_by_month,
    "owner_reactivation_by_month": audience.owner_reactivation_by_month,
    "creator_owner_acquisition": audience.creator_owner_acquisition,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(JOBS[name](spark, f"{data_dir}/sf0.01"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(audience.owner_share(spark, f"{data_dir}/sf0.01"))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "userid" in schema_line and "video_id" not in schema_line and "posted_at" not in schema_line


def test_audience_combines_before_shuffling_pairs(spark, data_dir):
    df = audience.creator_owner_audience(spark, f"{data_dir}/sf0.01")
    text = plan_text(df)
    assert "partial_max" in text and "partial_count" in text
    df.collect()
    final = plan_text(df)
    # Pairs and owner flags both read the current comments; their shuffle on comment_id runs once.
    assert "isFinalPlan=true" in final and "ReusedExchange" in final


@pytest.mark.parametrize("name", ["comment_feed_current", "feed_row_counts", "feed_delivery_report",
                                  "creator_comment_changes", "late_arrival_report"])
def test_feed_reductions_combine_before_shuffling(spark, data_dir, name):
    # A comment delivered very many times must reach its reducer as partial rows, not copies:
    # every exchange on comment_id sits above a partial aggregate.
    text = plan_text(getattr(feed, name)(spark, f"{data_dir}/sf0.01"))
    assert "partial_" in text
    assert "RoundRobinPartitioning" not in text and "REPARTITION_BY_COL" not in text


@pytest.mark.parametrize("job", [audience.owner_churn_by_month, audience.owner_reactivation_by_month])
def test_monthly_windows_see_pairs_only(spark, data_dir, job):
    # The windows over user run on distinct (user, month) pairs combined map-side first, and all
    # of a job's windows share a single shuffle on the user alone.
    text = plan_text(job(spark, f"{data_dir}/sf0.01"))
    assert "partial_max" in text and "Window (" in text
    assert len(re.findall(r"hashpartitioning\(userid#\d+, \d+\)", text)) == 1


def test_first_touch_combines_per_user_before_shuffling(spark, data_dir):
    # A very active user reaches the reducer as partial first-row summaries, not as its comments.
    text = plan_text(audience.creator_owner_acquisition(spark, f"{data_dir}/sf0.01"))
    assert "partial_min_by" in text and "partial_max" in text
