"""Comment files read in splits, and the owner report on them, against a plain reading of whole files."""

from __future__ import annotations

import random

import pytest

from pawprint.functions import csv_records as rec
from pawprint.functions import text
from pawprint.plans.exports import owner_report_from_csv
from pawprint.sources.csv_files import read_numbered_lines


@pytest.fixture
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, "100")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def made_up_files(folder) -> list[str]:
    """Made-up exports: quoted line breaks, commas and quotes, missing fields, blank lines, and one quote that never closes."""
    rng = random.Random(11)
    comments = ["my puppy barks", '"a dog, ""Rex"",\nand a\n\ncat"', "nice", "", "vacation café", '"x\r\ny"', "no, commas", '"bad" quote', '" "']
    found = []
    for i in range(5):
        lines = ["creator_name,userid,comment"]
        lines += [f"{rng.choice(['A', 'b', '', 'É'])},{rng.choice(['1', '2', '', ' 2', '77'])},{rng.choice(comments)}" for _ in range(60)]
        lines[rng.randrange(1, 60)] = ""
        if i == 4:
            lines[50] = 'A,5,"never closed'
        found.append(("\r\n" if i == 1 else "\n").join(lines) + ("" if i == 2 else "\n"))
        (folder / f"export {i}.csv").write_bytes(found[-1].encode())
    return found


def records(content: str):
    """A file's records after the header, read line by line."""
    lines, inside, held = content.split("\n"), False, []
    lines = [x.removesuffix("\r") for x in (lines[:-1] if lines[-1] == "" else lines)]
    for n, line in enumerate(lines):
        held.append(line)
        inside = rec.line_end_inside_quotes(line, inside)
        if not inside or n == len(lines) - 1:
            if n >= len(held) and "\n".join(held):
                yield rec.parse_record("\n".join(held))
            held = []


def test_lines_keep_their_numbers_across_splits(spark, tmp_path, small_splits):
    files = made_up_files(tmp_path)
    got = read_numbered_lines(spark, str(tmp_path)).collect()
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > len(files)
    for i, content in enumerate(files):
        lines = content.split("\n")
        lines = lines[:-1] if lines[-1] == "" else lines
        mine = sorted((r.line_no, r.line) for r in got if r.file_id.endswith(f"export%20{i}.csv"))
        assert mine == list(enumerate(lines, 1))


def test_files_with_only_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("creator_name,userid,comment\n")
    assert [tuple(r) for r in owner_report_from_csv(spark, str(tmp_path)).collect()] == [("users", None, 0), ("owners", None, 0)]
