"""Topic jobs: tokens, terms and which words owners use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions import text
from pawprint.functions.values import parse_user_id
from pawprint.operators import terms as tm
from pawprint.operators import word_space as ws
from pawprint.operators.survey import owner_label, pick_words, survey_latest
from pawprint.operators.topics import find_topics
from pawprint.plans.common import LABELED_COMMENTS_SQL, labeled
from pawprint.sources.tables import read_table


def comment_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of every current comment with text."""
    return tm.with_tokens(labeled(spark, root, ("comment",))).select("comment_id", "tokens")


def comment_terms(spark: SparkSession, root: str) -> DataFrame:
    """Tokens without English and custom stop words, per comment."""
    return tm.with_terms(labeled(spark, root, ("comment",))).select("comment_id", "terms")


def _owner_terms(spark: SparkSession, root: str, columns=()) -> DataFrame:
    return tm.with_terms(labeled(spark, root, (*columns, "comment")).where(F.col("label") == 1))


def owner_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Term occurrences in owner comments."""
    return tm.term_counts(_owner_terms(spark, root))


def owner_term_counts_union(spark: SparkSession, root: str) -> DataFrame:
    """Term occurrences with owner comments counted twice: the union of all comments with the owner comments."""
    df = tm.with_terms(labeled(spark, root, ("comment",)))
    return tm.term_counts(df, weight=F.lit(1) + F.col("label"))


def predicted_owner_terms(spark: SparkSession, root: str, model_name: str = "logistic_regression") -> DataFrame:
    """Term occurrences in the comments that an exported classifier predicts to come from owners."""
    chosen = read_table(spark, root, "model_scores").where(
        (F.col("model_name") == model_name) & (F.col("prediction") == 1.0)).select("comment_id").distinct()
    comments = labeled(spark, root, ("comment",)).join(chosen, "comment_id", "left_semi")
    return tm.term_counts(tm.with_terms(comments))


def top_owner_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent owner terms with their rank."""
    return tm.top_terms(owner_term_counts(spark, root), k)


def owner_topics(spark: SparkSession, root: str, n_topics: int = 8, n_terms: int = 10) -> DataFrame:
    """What owners write about, in ``n_topics`` topics: each one's leading terms and its share of owner comments."""
    return find_topics(_owner_terms(spark, root).select("comment_id", "terms"), n_topics, n_terms)


def creator_top_terms(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per creator, the ``k`` terms owners use most on that channel."""
    return tm.top_terms_per_key(_owner_terms(spark, root, ("creator_name",)), ["creator_name"], k=k)


def owner_term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per owner term: occurrences, owner comments using it and distinct owners."""
    return tm.term_document_frequency(_owner_terms(spark, root, ("userid",)))


def owner_term_lift(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """Terms owners use more than other commenters, relative to each group's total."""
    return tm.term_lift(tm.with_terms(labeled(spark, root, ("comment",))), min_count=min_count)


def related_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each word of the comments, the ``k`` words used in the most similar surroundings, to extend phrase lists."""
    tokens = tm.with_tokens(labeled(spark, root, ("comment",))).select("tokens")
    return ws.related_words(ws.word_vectors(tokens), k)


def owner_word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Two-word expressions that owners use."""
    owner = labeled(spark, root, ("userid", "comment")).where(F.col("label") == 1)
    return tm.word_pairs(tm.with_tokens(owner))


def rising_owner_terms(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, the terms that owners use more than they did before."""
    return tm.rising_terms(_owner_terms(spark, root, ("posted_at",)))


def survey_owner_words(spark: SparkSession, root: str, n_words: int = 7) -> DataFrame:
    """The few words that best tell surveyed pet owners from others, as an alternative to a hand-made phrase list."""
    users = tm.with_tokens(labeled(spark, root, ("userid", "comment"))).select(
        parse_user_id("userid").alias("user_id"), "tokens")
    answers = owner_label(survey_latest(read_table(spark, root, "owner_survey"))).where(F.col("owner").isNotNull())
    return pick_words(users.join(answers, "user_id"), n_words)


def embedding_vocabulary(spark: SparkSession, root: str, min_count: int = 5) -> DataFrame:
    """Tokens a word-vector fit would learn: at least ``min_count`` occurrences overall."""
    counts = tm.term_counts(tm.with_tokens(labeled(spark, root, ("comment",))), terms_col="tokens")
    return counts.where(F.col("n") >= min_count).select(F.col("term").alias("token"), "n")


def _stop_words_values_sql() -> str:
    words = text.stop_words()
    return ", ".join("('" + w.replace("'", "''") + "')" for w in words)


def _sql_with_terms() -> str:
    return LABELED_COMMENTS_SQL + f"""
, sw AS (SELECT * FROM (VALUES {_stop_words_values_sql()}) t(w))
, tok AS (SELECT comment_id, userid, creator_name, label,
                 regexp_extract_all(lower(comment), '[a-z0-9_]+') AS tokens FROM lab)
, occ AS (SELECT comment_id, userid, creator_name, label, tokens[i] AS term, i
          FROM tok, range(1, len(tokens) + 1) r(i))
, termocc AS (SELECT * FROM occ WHERE term NOT IN (SELECT w FROM sw))
"""


def comment_tokens_sql() -> str:
    """DuckDB statement of :func:`comment_tokens`."""
    return LABELED_COMMENTS_SQL + "SELECT comment_id, regexp_extract_all(lower(comment), '[a-z0-9_]+') AS tokens FROM lab"


def comment_terms_sql() -> str:
    """DuckDB statement of :func:`comment_terms`."""
    return _sql_with_terms() + """
SELECT t.comment_id, coalesce(list(o.term ORDER BY o.i) FILTER (WHERE o.term IS NOT NULL), []) AS terms
FROM tok t LEFT JOIN termocc o USING (comment_id) GROUP BY t.comment_id"""


def owner_term_counts_sql() -> str:
    """DuckDB statement of :func:`owner_term_counts`."""
    return _sql_with_terms() + "SELECT term, count(*) AS n FROM termocc WHERE label = 1 GROUP BY term"


def owner_term_counts_union_sql() -> str:
    """DuckDB statement of :func:`owner_term_counts_union`."""
    return _sql_with_terms() + "SELECT term, sum(1 + label)::BIGINT AS n FROM termocc GROUP BY term"


def top_owner_terms_sql() -> str:
    """DuckDB statement of :func:`top_owner_terms`."""
    return _sql_with_terms() + """
SELECT row_number() OVER (ORDER BY n DESC, term)::INTEGER AS rank, term, n FROM (
  SELECT term, count(*) AS n FROM termocc WHERE label = 1 GROUP BY term) ORDER BY rank LIMIT 100"""


def creator_top_terms_sql() -> str:
    """DuckDB statement of :func:`creator_top_terms`."""
    return _sql_with_terms() + """
SELECT creator_name, rank, term, n FROM (
  SELECT creator_name, term, n,
         row_number() OVER (PARTITION BY creator_name ORDER BY n DESC, term)::INTEGER AS rank
  FROM (SELECT creator_name, term, count(*) AS n FROM termocc WHERE label = 1 GROUP BY ALL))
WHERE rank <= 10"""


def owner_term_document_frequency_sql() -> str:
    """DuckDB statement of :func:`owner_term_document_frequency`."""
    return _sql_with_terms() + """
SELECT term, count(*) AS n, count(DISTINCT comment_id) AS n_comments,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS n_users
FROM termocc WHERE label = 1 GROUP BY term"""


def owner_term_lift_sql() -> str:
    """DuckDB statement of :func:`owner_term_lift`."""
    return _sql_with_terms() + """
, c AS (SELECT term, count(*) FILTER (WHERE label = 1) AS n_owner, count(*) FILTER (WHERE label = 0) AS n_other
        FROM termocc GROUP BY term)
, t AS (SELECT sum(n_owner) AS t1, sum(n_other) AS t0 FROM c)
SELECT term, n_owner, n_other, (n_owner / t.t1) / ((n_other + 1) / (t.t0 + 1)) AS lift
FROM c, t WHERE n_owner >= 20"""


def embedding_vocabulary_sql() -> str:
    """DuckDB statement of :func:`embedding_vocabulary`."""
    return _sql_with_terms() + "SELECT term AS token, count(*) AS n FROM occ GROUP BY term HAVING count(*) >= 5"


def owner_word_pairs_sql() -> str:
    """DuckDB statement of :func:`owner_word_pairs`."""
    words = ", ".join("'" + w.replace("'", "''") + "'" for w in text.ENGLISH_STOP_WORDS)
    return _sql_with_terms() + f"""
, pairs AS (SELECT a.term AS f, b.term AS s, coalesce('u' || a.userid, '') AS u
            FROM occ a JOIN occ b ON a.comment_id = b.comment_id AND b.i = a.i + 1
            WHERE a.label = 1 AND a.term NOT IN ({words}) AND b.term NOT IN ({words}))
, counts AS (SELECT f, s, count(*) AS n, count(DISTINCT u) AS n_users FROM pairs GROUP BY f, s)
, sums AS (SELECT *, sum(n) OVER (PARTITION BY f) AS nf, sum(n) OVER (PARTITION BY s) AS ns, sum(n) OVER () AS t FROM counts)
SELECT f, s, n, nf::BIGINT, ns::BIGINT, n::DOUBLE * t / (nf * ns) AS lift, n_users FROM sums"""


def rising_owner_terms_sql() -> str:
    """DuckDB statement of :func:`rising_owner_terms`."""
    return _sql_with_terms() + """
, dated AS (SELECT date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS month, term
            FROM termocc JOIN lab USING (comment_id) WHERE termocc.label = 1)
, months AS (SELECT month, count(*) AS t FROM dated GROUP BY month)
, counts AS (SELECT month, term, count(*) AS n FROM dated GROUP BY month, term)
, both_counts AS (
  SELECT c.month, c.term, c.n, m.t,
         (SELECT coalesce(sum(n), 0) FROM counts e WHERE e.term = c.term AND e.month < c.month)::BIGINT AS k,
         (SELECT coalesce(sum(t), 0) FROM months e WHERE e.month < c.month)::BIGINT AS b
  FROM counts c JOIN months m USING (month))
SELECT month, term, n, k AS n_before,
       2 * (n * ln(n / (t * (n + k) / (t + b))) + CASE WHEN k > 0 THEN k * ln(k / (b * (n + k) / (t + b))) ELSE 0 END) AS surge
FROM both_counts WHERE b > 0 AND n * b > k * t"""
