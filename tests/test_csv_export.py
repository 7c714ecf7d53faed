"""Export parsing: RFC 4180 edge cases, and the distributed scan against a sequential parse."""

from __future__ import annotations

import pytest

from pawprint.functions import csv_records as rec
from pawprint.sources.csv_export import parse_export_lines
from pawprint.sources.tables import read_table

HEADER = "creator_name,userid,comment"


def parse_lines(spark, lines, block_lines=4096, file_id=1):
    df = spark.createDataFrame([(file_id, i + 1, l) for i, l in enumerate(lines)],
                               "file_id long, line_no int, line string")
    return {r.first_line_no: (r.creator_name, r.userid, r.comment, r.status)
            for r in parse_export_lines(df, block_lines).collect()}


@pytest.mark.parametrize("block_lines", [4096, 2, 1])
def test_edge_cases(spark, block_lines):
    # Export lines made up for the test, several of them deliberately malformed.
    lines = [
        HEADER,
        "A,1,plain",
        "A,2,",
        'A,3,""',
        'A,4," "',
        'A,5,"x, y"',
        'A,6,"say ""hi"", ok"',
        'A,7,"l1',
        'l2"',
        "A,8",
        "A,9,p,q",
        ",10,z",
        "",
        'A,11,he said "hi"',
        'A,12,"closed"then',
        "A,13,after\r",
    ]
    got = parse_lines(spark, lines, block_lines)
    assert got == {
        2: ("A", "1", "plain", "ok"),
        3: ("A", "2", None, "ok"),
        4: ("A", "3", None, "ok"),
        5: ("A", "4", " ", "ok"),
        6: ("A", "5", "x, y", "ok"),
        7: ("A", "6", 'say "hi", ok', "ok"),
        8: ("A", "7", "l1\nl2", "ok"),
        10: (None, None, None, "bad_field_count"),
        11: (None, None, None, "bad_field_count"),
        12: (None, "10", "z", "ok"),
        14: ("A", "11", 'he said "hi"', "ok"),
        15: (None, None, None, "bad_quote"),
        16: ("A", "13", "after", "ok"),
    }


def test_unclosed_quote_runs_to_end_of_file(spark):
    # A made-up file whose quote never closes.
    got = parse_lines(spark, [HEADER, 'A,1,"never closed', "B,2,x", "C,3,y"], block_lines=1)
    assert got == {2: (None, None, None, "bad_quote")}


def sequential_parse(rows):
    """Brute force: walk each file's lines in order, tracking the quote state."""
    files = {}
    for f, n, line in sorted(rows):
        files.setdefault(f, []).append((n, line[:-1] if line.endswith("\r") else line))
    out = set()
    for f, lines in files.items():
        inside, start, buf = False, None, []

        def emit():
            text = "\n".join(buf)
            if start is not None and start > 1 and text != "":
                status, fields = rec.parse_record(text)
                out.add((f, start, *(fields or (None, None, None)), status))

        for n, line in lines:
            if not inside:
                emit()
                start, buf = n, [line]
            else:
                buf.append(line)
            inside = rec.line_end_inside_quotes(line, inside)
        emit()
    return out


@pytest.mark.parametrize("block_lines", [4096, 5])
def test_matches_sequential_parse(spark, data_dir, block_lines):
    lines = read_table(spark, f"{data_dir}/sf0.01", "csv_lines")
    expected = sequential_parse([tuple(r) for r in lines.collect()])
    got = {tuple(r) for r in parse_export_lines(lines, block_lines).collect()}
    assert got == expected


@pytest.mark.parametrize("block_lines", [2, 3])
def test_random_files_match_sequential_parse(spark, block_lines):
    # Made-up export files of random short lines over a quote-heavy alphabet: many records span
    # blocks and groups of blocks, and many files end inside a quote that never closes.
    import random

    rnd = random.Random(7 + block_lines)
    rows = []
    for f in range(12):
        n_lines = rnd.choice([1, 2, 9, 40, 70])
        for n in range(1, n_lines + 1):
            line = "".join(rnd.choice('aa,,"') for _ in range(rnd.randint(0, 6)))
            rows.append((f, n, line + ("\r" if rnd.random() < 0.1 else "")))
    df = spark.createDataFrame(rows, "file_id long, line_no int, line string")
    got = {tuple(r) for r in parse_export_lines(df, block_lines).collect()}
    expected = sequential_parse(rows)
    assert any(r[-1] == "bad_quote" for r in expected)
    assert got == expected


def test_unclosed_quote_after_many_groups(spark):
    # A made-up file: 30 good records, then a quote that never closes, then 20 more lines.
    lines = [HEADER] + [f"A,{i},c{i}" for i in range(30)] + ['B,x,"open'] + [f"C,{i},d" for i in range(20)]
    got = parse_lines(spark, lines, block_lines=2)
    assert got[32] == (None, None, None, "bad_quote")
    assert len(got) == 31 and all(got[n][3] == "ok" for n in range(2, 32))


def test_line_rules_as_regex_equal_the_state_machine(spark):
    import itertools

    from pyspark.sql import functions as F

    lines = ["".join(t) for n in range(8) for t in itertools.product('a,"', repeat=n)]
    lines += ['say ""hi"", ok"', '"x"y,"z', 'a\r', '"' + "w, " * 3000]
    df = spark.createDataFrame([(l,) for l in lines], "line string").select(
        "line",
        F.col("line").rlike(rec.ENDS_INSIDE_FROM_RECORD_START).alias("lo"),
        F.col("line").rlike(rec.ENDS_INSIDE_FROM_INSIDE).alias("li"),
    )
    for r in df.collect():
        assert r.lo == rec.line_end_inside_quotes(r.line, False), r.line
        assert r.li == rec.line_end_inside_quotes(r.line, True), r.line


def test_record_rules_as_regex_equal_the_state_machine(spark):
    import itertools

    from pyspark.sql import functions as F

    from pawprint.sources.csv_export import parse_record_text

    texts = ["".join(t) for n in range(1, 8) for t in itertools.product('a,"\n', repeat=n)]
    texts += ['A,6,"say ""hi"", ok"', 'A,7,"l1\nl2"', ',10,z', 'A,1,', '"""",x,""']
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_record_text(F.col("text")).alias("r"))
    for row in df.collect():
        status, fields = rec.parse_record(row.text)
        got = (row.r.status, [row.r.creator_name, row.r.userid, row.r.comment])
        assert got == (status, fields or [None, None, None]), row.text
