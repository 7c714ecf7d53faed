"""SQL over a table that the session doesn't have."""

from __future__ import annotations

from pawprint.operators.sql_views import query_view


def test_views_of_the_session_stay(spark):
    spark.range(3).createOrReplaceTempView("comments")
    got = query_view(spark.range(10), "comments", "SELECT count(*) AS n FROM {comments}")
    assert got.first().n == 10 and spark.table("comments").count() == 3
    spark.catalog.dropTempView("comments")
