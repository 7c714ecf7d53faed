"""Survey answers: the latest answer per user and the owner label it implies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.functions.values import count_if, parse_user_id, ratio, rounded_ratio
from pawprint.operators.audience import user_owner_flags
from pawprint.workspace import fresh_folder


def survey_latest(survey: DataFrame) -> DataFrame:
    """Each user's latest answer (values unchanged) and how many rows the user has."""
    cols = ["responded_at", "owns_dog", "owns_cat", "pets_count"]
    per_user = survey.groupBy("user_id").agg(
        F.max_by(F.struct(*cols), "responded_at").alias("_l"), F.count(F.lit(1)).cast("bigint").alias("n_responses")
    )
    return per_user.select("user_id", *[F.col(f"_l.{c}").alias(c) for c in cols], "n_responses")


def owner_label(latest: DataFrame) -> DataFrame:
    """owner: true if a dog or a cat is owned, false if neither, null when unknown."""
    dog, cat = F.col("owns_dog"), F.col("owns_cat")
    owner = F.when(dog | cat, F.lit(True)).when(~dog & ~cat, F.lit(False))
    return latest.select("user_id", owner.alias("owner"))


def keyword_owner_users(labeled: DataFrame) -> DataFrame:
    """Per usable integer user id: ``kw`` 1 if any of its comments has label 1, else 0."""
    return (
        labeled.select(parse_user_id("userid").alias("user_id"), "label")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("label").alias("kw"))
    )


def keyword_survey_agreement(labeled: DataFrame, survey_labels: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of keyword owners against surveyed owners."""
    kw = keyword_owner_users(labeled)
    both = kw.join(survey_labels.where(F.col("owner").isNotNull()), "user_id")
    k, s = F.col("kw") == 1, F.col("owner")
    counts = both.agg(
        count_if(k & s).alias("tp"), count_if(k & ~s).alias("fp"),
        count_if(~k & s).alias("fn"), count_if(~k & ~s).alias("tn"),
    )
    return counts.select(
        "tp", "fp", "fn", "tn",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def corrected_owner_share(labeled: DataFrame, survey_labels: DataFrame) -> DataFrame:
    """The keyword owner share of all commenters, corrected by the rule's survey agreement.

    The rule flags n_owners of n_users commenters. Among surveyed users who answered, precision
    is the share of flagged users who say they own a pet and recall the share of those owners the
    rule flags, so the rule's flagged count times precision over recall estimates the true owner
    count. ``corrected_share`` is that estimate over n_users, at most 1, rounded to 3 places; it
    is null when precision or recall is unknown or recall is 0.

    Both inputs are reduced to one row each; the two rows are stacked and folded into one by a
    global aggregate, so no join of the two sides is needed.
    """
    users = user_owner_flags(labeled).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"), count_if(F.col("is_owner") == 1).alias("n_owners")
    )
    agreement = keyword_survey_agreement(labeled, survey_labels).select("tp", "fp", "fn", "tn")
    none = F.lit(None).cast("bigint")
    stacked = users.select("n_users", "n_owners", *[none.alias(c) for c in ("tp", "fp", "fn", "tn")]).unionByName(
        agreement.select(none.alias("n_users"), none.alias("n_owners"), "tp", "fp", "fn", "tn")
    )
    cols = ("n_users", "n_owners", "tp", "fp", "fn", "tn")
    one = stacked.agg(*[F.max(c).alias(c) for c in cols])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = ratio(tp, tp + fp), ratio(tp, tp + fn)
    estimate = ratio(F.col("n_owners"), F.col("n_users")) * F.try_divide(precision, F.nullif(recall, F.lit(0.0)))
    return one.select(
        "n_users",
        "n_owners",
        rounded_ratio(F.col("n_owners"), F.col("n_users")).alias("keyword_share"),
        "tp", "fp", "fn", "tn",
        precision.alias("precision"),
        recall.alias("recall"),
        # least() skips nulls, so an undefined estimate must stay null explicitly.
        F.when(estimate.isNotNull(), F.round(F.least(F.lit(1.0), estimate), 3)).alias("corrected_share"),
    )


def model_survey_agreement(scored: DataFrame, survey_labels: DataFrame) -> DataFrame:
    """Per model: surveyed users by predicted and stated ownership, with precision and recall.

    ``scored`` has model_name, userid and prediction; a user is a predicted owner if any comment is.
    """
    users = (scored.select("model_name", parse_user_id("userid").alias("user_id"), "prediction")
             .where(F.col("user_id").isNotNull()).groupBy("model_name", "user_id")
             .agg(F.max(F.coalesce((F.col("prediction") == 1.0), F.lit(False))).alias("predicted")))
    both = users.join(survey_labels.where(F.col("owner").isNotNull()), "user_id")
    owner, predicted = F.col("owner"), F.col("predicted")
    counts = both.groupBy("model_name").agg(
        count_if(predicted & owner).alias("tp"), count_if(predicted & ~owner).alias("fp"),
        count_if(~predicted & owner).alias("fn"), count_if(~predicted & ~owner).alias("tn"))
    return counts.select("*", ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                         ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def pick_words(comments: DataFrame, n_words: int = 7) -> DataFrame:
    """Words that together find the owners among users best, picked one by one by their F1 score.

    ``comments`` has user_id, owner (true or false, the same for all rows of a user) and tokens. A user is found by using
    any picked word. Each step picks the word that raises F1 most, the first in code-point order on ties, and
    picking ends when none raises it. Returns step, word and the tp, fp, fn and f1 after it. The distinct words
    of each user are stored once; every step counts those of users not found yet, and only its best word
    reaches the driver.
    """
    spark = comments.sparkSession
    folder = fresh_folder(spark, "user-words")
    comments.select("user_id", "owner", F.explode("tokens").alias("word")).distinct().write.parquet(folder)
    words = spark.read.parquet(folder)
    owners = comments.where("owner").select("user_id").distinct().count()
    picks: list[tuple] = []
    tp = fp = 0
    while len(picks) < n_words:
        found = words.where(F.col("word").isin([p[1] for p in picks])).select("user_id").distinct()
        counts = words.join(found, "user_id", "left_anti").groupBy("word").agg(
            count_if(F.col("owner")).alias("tp"), count_if(~F.col("owner")).alias("fp"))
        new_tp, new_fp = F.col("tp") + tp, F.col("fp") + fp
        best = counts.select("word", new_tp.alias("tp"), new_fp.alias("fp"), (2 * new_tp / (new_tp + new_fp + owners)).alias("f1")
                             ).orderBy(F.col("f1").desc(), "word").first()
        # Whole numbers decide whether F1 rises, so rounding can't add a word.
        if best is None or best["tp"] * (tp + fp + owners) <= tp * (best["tp"] + best["fp"] + owners):
            break
        tp, fp = best["tp"], best["fp"]
        picks.append((len(picks) + 1, best["word"], tp, fp, owners - tp, best["f1"]))
    return spark.createDataFrame(picks, "step int, word string, tp bigint, fp bigint, fn bigint, f1 double")
