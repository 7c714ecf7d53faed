"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pawprint-test-ckpt-"))
    yield session
    session.stop()


TABLES = ["comment_log", "csv_lines", "creator_profiles", "owner_survey", "word_vectors", "model_scores"]


def duck_for(root: str):
    """DuckDB connection with the tables of ``root`` registered as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    return duck_for(f"{data_dir}/sf0.01")


@pytest.fixture(scope="session")
def odd_duck(data_dir):
    """The small tables with nulls, repeated rows and repeated keys, when they are present."""
    root = f"{data_dir}/odd"
    if not os.path.exists(f"{root}/comment_log.parquet"):
        pytest.skip("no odd tables next to the scale folders")
    return root, duck_for(root)
