"""Spark's CSV reader on export files: default options versus RFC 4180 quoting."""

from __future__ import annotations

from pawprint.sources.csv_files import read_comment_csv

# Made-up export file for the test, one record per edge case.
LINES = [
    "creator_name,userid,comment",
    "A,1,plain",
    "A,2,",
    'A,3,""',
    'A,4," "',
    'A,5,"x, y"',
    'A,6,"say ""hi"", ok"',
    'A,7,"l1\nl2"',
    "A,8",
    "A,9,p,q",
    ",10,z",
]


def write_file(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join(LINES) + "\n")
    return str(path)


def test_multi_line_reads_rfc4180(spark, tmp_path):
    rows = {r.userid: (r.creator_name, r.comment) for r in read_comment_csv(spark, write_file(tmp_path), True).collect()}
    assert rows["1"] == ("A", "plain")
    assert rows["2"] == ("A", None) and rows["3"] == ("A", None)
    assert rows["4"] == ("A", " ")
    assert rows["5"] == ("A", "x, y")
    assert rows["6"] == ("A", 'say "hi", ok')
    assert rows["7"] == ("A", "l1\nl2")
    assert rows["8"] == ("A", None) and rows["9"] == ("A", "p")
    assert rows["10"] == (None, "z")


def test_default_options_split_quoted_newline(spark, tmp_path):
    rows = read_comment_csv(spark, write_file(tmp_path)).collect()
    assert len(rows) == len(LINES)  # the quoted line break gives one stray row
    assert [r.comment for r in rows if r.userid == "7"] == ["l1"]
