"""Tokens, topic terms and term counts.

Term counting explodes each comment's term array and counts with a partial aggregation, so a
very common term is pre-counted in every partition before the shuffle on ``term``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawprint.functions import text
from pawprint.functions.values import utc_month
from pawprint.operators.audience import rank_top
from pawprint.workspace import checkpointed


def with_tokens(comments: DataFrame, text_col: str = "comment", out_col: str = "tokens",
                pattern: str = text.TOKEN_PATTERN) -> DataFrame:
    """Adds the comment's lower-case word tokens, order and repeats kept."""
    return comments.withColumn(out_col, text.tokens(text_col, pattern))


def with_terms(
    comments: DataFrame,
    text_col: str = "comment",
    out_col: str = "terms",
    extra_stop_words: Sequence[str] = text.CUSTOM_STOP_WORDS,
) -> DataFrame:
    """Adds the comment's tokens without stop words, order and repeats kept."""
    words = text.stop_words(extra_stop_words)
    return comments.withColumn(out_col, text.remove_stop_words(text.tokens(text_col), words))


def term_occurrences(df: DataFrame, terms_col: str = "terms", keep: Sequence[str] = ()) -> DataFrame:
    """One row per term occurrence (``term``) with the ``keep`` columns."""
    return df.select(*keep, F.explode(F.col(terms_col)).alias("term"))


def term_counts(df: DataFrame, terms_col: str = "terms", weight: F.Column | None = None) -> DataFrame:
    """Occurrences per term (repeats within a comment count), optionally weighted per comment."""
    if weight is None:
        occ = df.select(F.explode(F.col(terms_col)).alias("term"))
        return occ.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    occ = df.select(weight.alias("_w"), F.explode(F.col(terms_col)).alias("term"))
    return occ.groupBy("term").agg(F.sum("_w").cast("bigint").alias("n")).where(F.col("n") > 0)


def top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms; ties by term in code-point order."""
    return rank_top(counts, [F.col("n").desc(), F.col("term").asc()], k).select("rank", "term", "n")


def top_terms_per_key(df: DataFrame, key_cols: Sequence[str], terms_col: str = "terms", k: int = 10) -> DataFrame:
    """Per key, the ``k`` most frequent terms with a 1-based rank (ties by term).

    Counting first leaves at most one row per (key, term), so each key's window holds at most
    its vocabulary, however many comments the key has.
    """
    counts = (
        df.select(*key_cols, F.explode(F.col(terms_col)).alias("term"))
        .groupBy(*key_cols, "term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )
    w = Window.partitionBy(*key_cols).orderBy(F.col("n").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*key_cols, "rank", "term", "n")


def term_document_frequency(df: DataFrame, terms_col: str = "terms", doc_col: str = "comment_id",
                            user_col: str = "userid") -> DataFrame:
    """Per term: occurrences, documents containing it and distinct users (null one user).

    Three stacked group-bys, each with map-side combining, in place of two distinct aggregates.
    """
    occ = df.select(doc_col, user_col, F.explode(F.col(terms_col)).alias("term"))
    per_doc = occ.groupBy("term", doc_col, user_col).agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_doc.groupBy("term", user_col).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_docs"))
    return per_user.groupBy("term").agg(
        F.sum("_n").cast("bigint").alias("n"),
        F.sum("_docs").cast("bigint").alias("n_comments"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
    )


def term_lift(df: DataFrame, terms_col: str = "terms", flag_col: str = "label", min_count: int = 20) -> DataFrame:
    """Terms used more by flag-1 comments than others, relative to each group's term total.

    lift = (n_owner / T1) / ((n_other + 1) / (T0 + 1)). The per-term counts (one row per
    vocabulary word) are checkpointed once; the totals are scalar subqueries over them.
    """
    occ = df.select(F.col(flag_col).alias("_f"), F.explode(F.col(terms_col)).alias("term"))
    counts = occ.groupBy("term").agg(
        F.sum(F.when(F.col("_f") == 1, 1).otherwise(0)).cast("bigint").alias("n_owner"),
        F.sum(F.when(F.col("_f") == 1, 0).otherwise(1)).cast("bigint").alias("n_other"),
    )
    counts = checkpointed(counts)
    t1 = counts.select(F.sum("n_owner")).scalar()
    t0 = counts.select(F.sum("n_other")).scalar()
    lift = (F.col("n_owner") / t1.cast("double")) / ((F.col("n_other") + 1) / (t0 + 1).cast("double"))
    return counts.where(F.col("n_owner") >= min_count).select("term", "n_owner", "n_other", lift.alias("lift"))


def word_pairs(df: DataFrame, tokens_col: str = "tokens", user_col: str = "userid",
               stop_words: Sequence[str] = text.ENGLISH_STOP_WORDS) -> DataFrame:
    """Pairs of words that stand next to each other, with their occurrences, lift and distinct users.

    Neither word may be a stop word, and leaving out stop words makes no neighbours. ``n_first`` and ``n_second`` are
    the occurrences of all pairs with the same first and second word; ``lift`` is n over what these would give
    by chance. A null user is one user.
    """
    tokens = F.col(tokens_col)
    following = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens), F.lit(0)))
    pairs = F.zip_with(tokens, following, lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    used = df.select(user_col, F.explode(pairs).alias("p")).select(user_col, "p.*").where(
        F.col("second_word").isNotNull() & ~F.col("first_word").isin(*stop_words) & ~F.col("second_word").isin(*stop_words))
    per_user = used.groupBy("first_word", "second_word", user_col).agg(F.count("*").alias("_n"))
    counts = checkpointed(per_user.groupBy("first_word", "second_word").agg(
        F.sum("_n").alias("n"), F.count("*").alias("n_users")))
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("n_second"))
    total = counts.select(F.sum("n")).scalar().cast("double")
    lift = F.col("n") * total / (F.col("n_first").cast("double") * F.col("n_second"))
    return counts.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "n", "n_first", "n_second", lift.alias("lift"), "n_users")


def rising_terms(df: DataFrame, terms_col: str = "terms", time_col: str = "posted_at") -> DataFrame:
    """Terms with a larger share of a UTC month's term occurrences than of those in all months before.

    ``surge`` is the likelihood ratio against an unchanged share (G test): the higher, the surer the rise. The first
    month has nothing to rise from. Later months change no earlier month's rows.
    """
    counts = checkpointed(df.select(utc_month(time_col).alias("month"), F.explode(terms_col).alias("term"))
                          .where("month IS NOT NULL").groupBy("month", "term").agg(F.count("*").alias("n")))

    def before(column: str, *keys: str):
        earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0))

    months = counts.groupBy("month").agg(F.sum("n").alias("_t")).withColumn("_b", before("_t"))  # a row per month
    rows = counts.withColumn("n_before", before("n", "term")).join(F.broadcast(months), "month").where("_b > 0")
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    share = (F.col("n") + F.col("n_before")) / (F.col("_t") + F.col("_b"))
    part = lambda n, of: F.when(F.col(n) > 0, F.col(n) * F.ln(F.col(n) / (F.col(of) * share))).otherwise(0.0)
    return rows.where(exact("n", "_b") > exact("n_before", "_t")).select(
        "month", "term", "n", "n_before", (2 * (part("n", "_t") + part("n_before", "_b"))).alias("surge"))
