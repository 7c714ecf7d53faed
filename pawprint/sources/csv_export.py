"""Parsing comment export files delivered as one row per physical line.

A quoted comment can span lines, so where a record starts depends on every earlier line of
the file. Each line's effect on the quote state is a function of the state it starts in
(outside or inside quotes), computed per line with two regular expressions. These functions
compose, so the state at each line is a prefix composition, done in levels so that no step puts
a whole file, or a whole record that never closes, in one task:

1. up: lines are cut into blocks of ``block_lines`` consecutive lines and blocks into groups of
   ``block_lines`` blocks; each summary is folded from at most ``block_lines`` values;
2. down: the state entering each group comes from a window over the file's groups (one row per
   ``block_lines ** 2`` lines), then each block's from a window over its group and each line's
   from a window over its block, using the last function that forces a state and the parity of
   swaps after it.

Lines that start outside quotes start records. Each line is tagged with its record's first
line, lines are grouped per record (a closed record is small), joined with line feeds and parsed
with regular expressions; no step leaves the JVM. A file that ends inside quotes ends with a
'bad_quote' record, taken from the file's summary without gathering its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawprint.functions import csv_records as rec

def parse_record_text(text: Column) -> Column:
    """Struct (status, creator_name, userid, comment) of one record's text, in the JVM.

    'bad_quote' when the record is not well quoted; else its fields are extracted in order, and
    the record is 'bad_field_count' unless there are exactly three. Quoted fields lose their
    outer quotes and doubled quotes become one; empty fields become null.
    """
    raw = F.regexp_extract_all(text, F.lit(rec.RECORD_FIELD), 1)

    def clean(f: Column) -> Column:
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        value = F.when(f.startswith('"'), inner).otherwise(f)
        return F.when(value != "", value)

    fields = F.transform(raw, clean)
    status = (
        F.when(~text.rlike(rec.WELL_QUOTED_RECORD), F.lit(rec.BAD_QUOTE))
        .when(F.size(raw) != 3, F.lit(rec.BAD_FIELD_COUNT))
        .otherwise(F.lit(rec.OK))
    )
    ok = status == rec.OK
    return F.struct(
        status.alias("status"),
        F.when(ok, fields[0]).alias("creator_name"),
        F.when(ok, fields[1]).alias("userid"),
        F.when(ok, fields[2]).alias("comment"),
    )


def _apply(fn_out: Column, fn_in: Column, state: Column) -> Column:
    """Applies a quote-state function (its results from outside / inside) to ``state``."""
    return F.when(state, fn_in).otherwise(fn_out)


def with_entering_state(df: DataFrame, part_cols: list[str], order_col: str, fn_out: str, fn_in: str,
                        initial: Column, out_col: str) -> DataFrame:
    """Adds ``out_col``: the quote state entering each row, composing earlier rows' functions.

    A function is constant when both results agree, a swap when it flips the state, else the
    identity. The state entering a row is the value of the last constant before it (or
    ``initial``), flipped once per swap in between.
    """
    w = Window.partitionBy(*part_cols).orderBy(order_col)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_const = F.col(fn_out) == F.col(fn_in)
    is_swap = (F.col(fn_out) & ~F.col(fn_in)).cast("int")
    df = df.withColumn("_swaps", F.sum(is_swap).over(upto))
    df = df.withColumn(
        "_lc",
        F.max(F.when(is_const, F.struct(F.col(order_col).alias("k"), F.col(fn_out).alias("v"),
                                        F.col("_swaps").alias("s")))).over(before),
    )
    swaps_since = F.col("_swaps") - is_swap - F.coalesce(F.col("_lc.s"), F.lit(0))
    start = F.when(F.col("_lc").isNotNull(), F.col("_lc.v")).otherwise(initial)
    return df.withColumn(out_col, start != ((swaps_since % 2) == 1)).drop("_swaps", "_lc")


# A summary of consecutive lines, for either entering state (o: outside quotes, i: inside): the
# state after them (o, i) and the last line among them that starts a record (o_last, i_last).
SUMMARY = ("o", "i", "o_last", "i_last")


def _compose_children(children: DataFrame, parent_cols: list[str], order_col: str) -> DataFrame:
    """One summary per parent, composing its children's summaries in ``order_col`` order.

    Each parent has at most ``block_lines`` children, so the fold works on a bounded array.
    """

    def step(acc, x):
        after = [_apply(x["o"], x["i"], acc[s]).alias(s) for s in ("o", "i")]
        last = [F.coalesce(F.when(acc[s], x["i_last"]).otherwise(x["o_last"]), acc[f"{s}_last"]).alias(f"{s}_last")
                for s in ("o", "i")]
        return F.struct(*after, *last)

    identity = F.struct(F.lit(False).alias("o"), F.lit(True).alias("i"),
                        F.lit(None).cast("long").alias("o_last"), F.lit(None).cast("long").alias("i_last"))
    ordered = F.array_sort(F.collect_list(F.struct(order_col, *SUMMARY)))
    return children.groupBy(*parent_cols).agg(F.aggregate(ordered, identity, step).alias("_f")).select(
        *parent_cols, *[F.col(f"_f.{c}").alias(c) for c in SUMMARY]
    )


def _enter_children(children: DataFrame, parent_cols: list[str], order_col: str, parent_in: Column,
                    parent_prev: Column) -> DataFrame:
    """Adds ``state_in`` and ``prev_start`` to each child summary within its parent.

    ``state_in`` is the quote state entering the child; ``prev_start`` the last record start
    before it in the file, from earlier siblings or else from before the parent.
    """
    df = with_entering_state(children, parent_cols, order_col, "o", "i", parent_in, "state_in")
    last = F.when(F.col("state_in"), F.col("i_last")).otherwise(F.col("o_last"))
    before = Window.partitionBy(*parent_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("prev_start", F.coalesce(F.max(last).over(before), parent_prev))


def parse_export_lines(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Records of export files: file_id, first_line_no, the three fields and a status.

    ``lines`` has file_id, line_no and line. Line 1 of each file is the header and gives no
    row; empty records give no row; fields of records that are not 'ok' are null.
    """
    b = F.lit(block_lines)
    base = lines.select(
        "file_id",
        "line_no",
        F.regexp_replace("line", "\r\\z", "").alias("line"),
    ).withColumn("block", F.floor((F.col("line_no") - 1) / b).cast("long"))
    # Each line's effect on the quote state, as two JVM regular-expression tests; a line entered
    # outside quotes starts a record.
    base = base.select(
        "file_id", "line_no", "line", "block",
        F.col("line").rlike(rec.ENDS_INSIDE_FROM_RECORD_START).alias("o"),
        F.col("line").rlike(rec.ENDS_INSIDE_FROM_INSIDE).alias("i"),
        F.col("line_no").cast("long").alias("o_last"),
        F.lit(None).cast("long").alias("i_last"),
    )

    # 1. Up: summaries of blocks (block_lines lines) and of groups (block_lines blocks), each
    #    folded from a bounded array, so a file of any size never meets in one task.
    blocks = _compose_children(base, ["file_id", "block"], "line_no").withColumn(
        "group", F.floor(F.col("block") / b).cast("long")
    )
    groups = _compose_children(blocks, ["file_id", "group"], "block")

    # 2. Down: the state entering each group (a file starts outside quotes), then each block;
    #    the window over a file's groups holds one row per block_lines ** 2 lines.
    groups = _enter_children(groups, ["file_id"], "group", F.lit(False), F.lit(None).cast("long"))
    # A file that ends inside quotes ends with a record whose quote never closes: 'bad_quote'
    # from its first line to the end of the file. The file's last group tells where it starts
    # (``_open``), over the same window partitioning, and that record's lines are never gathered.
    whole_file = Window.partitionBy("file_id")
    after = F.when(F.col("state_in"), F.col("i")).otherwise(F.col("o"))
    last_start = F.coalesce(F.when(F.col("state_in"), F.col("i_last")).otherwise(F.col("o_last")), F.col("prev_start"))
    groups = groups.withColumn("_open", F.max_by(F.when(after, last_start), "group").over(whole_file)).withColumn(
        "_is_last", F.col("group") == F.max("group").over(whole_file)
    )
    open_records = groups.where(F.col("_is_last") & F.col("_open").isNotNull()).select(
        "file_id", F.col("_open").alias("first_line_no")
    )
    blocks = blocks.join(
        groups.select("file_id", "group", F.col("state_in").alias("_g_in"), F.col("prev_start").alias("_g_prev"), "_open"),
        ["file_id", "group"],
    )
    blocks = _enter_children(blocks, ["file_id", "group"], "block", F.col("_g_in"), F.col("_g_prev"))

    # 3. The state entering each line, and the record each line belongs to.
    lines_b = base.join(
        blocks.select("file_id", "block", F.col("state_in").alias("_b_in"), F.col("prev_start").alias("_b_prev"), "_open"),
        ["file_id", "block"],
    )
    lines_b = with_entering_state(lines_b, ["file_id", "block"], "line_no", "o", "i", F.col("_b_in"), "line_in")
    in_block = Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    tagged = lines_b.withColumn(
        "first_line_no",
        F.coalesce(F.max(F.when(~F.col("line_in"), F.col("line_no"))).over(in_block), F.col("_b_prev")),
    ).where(~F.col("first_line_no").eqNullSafe(F.col("_open")))

    records = tagged.groupBy("file_id", "first_line_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_ls")
    ).select("file_id", "first_line_no", F.concat_ws("\n", F.transform("_ls", lambda x: x["line"])).alias("text"))
    records = records.where((F.col("first_line_no") > 1) & (F.col("text") != ""))
    parsed = records.withColumn("_r", parse_record_text(F.col("text"))).select(
        "file_id", "first_line_no",
        F.col("_r.creator_name").alias("creator_name"), F.col("_r.userid").alias("userid"),
        F.col("_r.comment").alias("comment"), F.col("_r.status").alias("status"),
    )
    unclosed = open_records.where(F.col("first_line_no") > 1).select(
        "file_id", "first_line_no",
        *[F.lit(None).cast("string").alias(c) for c in ("creator_name", "userid", "comment")],
        F.lit(rec.BAD_QUOTE).alias("status"),
    )
    return parsed.unionByName(unclosed).withColumn("first_line_no", F.col("first_line_no").cast(lines.schema["line_no"].dataType))
