"""Running Spark SQL over a DataFrame registered under a name."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """The result of ``sql`` over ``df``, which the statement calls ``{name}``.

    Spark registers ``df`` as a temporary view of its own for the statement, so no view of the session is replaced.
    """
    return df.sparkSession.sql(sql, **{name: df})


# Union counts per creator in SQL: each comment once, owner comments a second time.
CREATOR_UNION_COUNTS_SPARK_SQL = """
SELECT creator_name, CAST(sum(1 + label) AS BIGINT) AS n
FROM {labeled_comments}
GROUP BY creator_name
"""
