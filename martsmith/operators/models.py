"""Learned checks: unusual balance movements, holidays likely to end, matching clients.

All are fitted by Spark: the balance profile by aggregation (approximate medians
combine map-side, so one very active account costs no more than others), the holiday
and client-matching models with Spark ML's logistic regression.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsmith.operators import balances as balance_ops
from martsmith.operators.estimates import deal_sample
from martsmith.sources.tables import materialize, new_work_folder

log = logging.getLogger("martsmith.models")

# Scale factor turning a median absolute deviation into a standard deviation for
# normally distributed data.
MAD_TO_SD = 1.4826


def fit_for_tasks(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` and return the model as saved and loaded again, without its training summary.

    The summary holds the session, which can't be sent to tasks once any write in it was observed.
    """
    path = new_work_folder(train.sparkSession, "model")
    pipeline.fit(train).save(path)
    return PipelineModel.load(path)


# ------------------------------------------------------------------ balance movements


def _profile(moves: DataFrame, key: str) -> DataFrame:
    centre = moves.groupBy(key).agg(
        F.percentile_approx("movement", 0.5, 10_000).alias("__med"), F.count(F.lit(1)).alias("__days")
    )
    spread = (
        moves.join(centre, key)
        .withColumn("__dev", F.abs(F.col("movement") - F.col("__med")))
        .groupBy(key)
        .agg(F.percentile_approx("__dev", 0.5, 10_000).alias("__mad"))
    )
    return centre.join(spread, key)


def balance_anomalies(balances: DataFrame, accounts: DataFrame, threshold: float = 6.0, department_days: int = 20) -> DataFrame:
    """Days whose movement (closing minus opening) is far from the account's usual one.

    The profile of an account is the median movement and its median absolute
    deviation, blended with its department's: the department counts as much as
    ``department_days`` days of the account's own, so its say fades as an account's
    history grows. ``score`` is the distance from the median in robust
    standard deviations, and days scoring above ``threshold`` are returned.
    ``chain_break`` tells whether the day's opening also breaks the chain, so the
    days the exact check misses are those with ``chain_break`` false.
    """
    moves = balances.filter(
        F.col("account_rk").isNotNull() & F.col("account_in_sum").isNotNull() & F.col("account_out_sum").isNotNull()
    ).select(
        "account_rk", "effective_date",
        (F.col("account_out_sum") - F.col("account_in_sum")).cast("double").alias("movement"),
    )
    department = accounts.groupBy("account_rk").agg(F.min("department_rk").alias("department_rk"))
    moves = moves.join(department, "account_rk", "left")
    own = _profile(moves, "account_rk")
    dept = _profile(moves, "department_rk").select(
        "department_rk", F.col("__med").alias("__dmed"), F.col("__mad").alias("__dmad")
    )
    scored = moves.join(own, "account_rk").join(dept, "department_rk", "left")
    own_share = F.col("__days") / (F.col("__days") + department_days)

    def blend(own_value: str, department_value: str) -> Column:
        mixed = own_share * F.col(own_value) + (1 - own_share) * F.col(department_value)
        return F.coalesce(mixed, F.col(own_value))

    centre, spread = blend("__med", "__dmed"), blend("__mad", "__dmad")
    scale = F.greatest(spread * MAD_TO_SD, F.lit(0.01))
    scored = scored.withColumn("typical_movement", centre).withColumn("typical_spread", spread).withColumn(
        "score", F.abs(F.col("movement") - centre) / scale
    )
    breaks = balance_ops.balance_breaks(balances).select("account_rk", "effective_date").distinct().withColumn("chain_break", F.lit(True))
    return (
        scored.filter(F.col("score") > threshold)
        .join(breaks, ["account_rk", "effective_date"], "left")
        .select(
            "account_rk", "effective_date", "movement", "typical_movement", "typical_spread", "score",
            F.coalesce(F.col("chain_break"), F.lit(False)).alias("chain_break"),
        )
    )


# ------------------------------------------------------------------ holiday completion

_CATEGORIES = ["holiday_type", "deal_type"]
_NUMBERS = ["planned_days", "extension_days", "deal_age_days", "log_deal_sum", "start_month"]


def holiday_features(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Holidays with their deal's latest version attributes and numeric features.

    ``ended`` is true when the holiday has an actual end date or is flagged finished.
    """
    latest = deals.filter(F.col("deal_rk").isNotNull()).groupBy("deal_rk").agg(
        F.max_by(F.struct("deal_type_cd", "deal_sum", "deal_start_date"), F.struct("effective_from_date", "processed_dttm")).alias("__d")
    )
    joined = holidays.join(latest, "deal_rk", "left")
    return joined.select(
        "deal_rk", "loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
        F.coalesce(F.upper(F.trim("loan_holiday_type_cd")), F.lit("?")).alias("holiday_type"),
        F.coalesce(F.upper(F.trim("__d.deal_type_cd")), F.lit("?")).alias("deal_type"),
        F.coalesce(F.datediff("loan_holiday_finish_date", "loan_holiday_start_date"), F.lit(0)).cast("double").alias("planned_days"),
        F.coalesce(F.datediff("loan_holiday_last_possible_date", "loan_holiday_finish_date"), F.lit(0)).cast("double").alias("extension_days"),
        F.coalesce(F.datediff("loan_holiday_start_date", "__d.deal_start_date"), F.lit(0)).cast("double").alias("deal_age_days"),
        F.log1p(F.greatest(F.coalesce(F.col("__d.deal_sum").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_deal_sum"),
        F.coalesce(F.month("loan_holiday_start_date"), F.lit(0)).cast("double").alias("start_month"),
        (F.col("loan_holiday_fact_finish_date").isNotNull() | F.coalesce(F.col("loan_holiday_finish_flg"), F.lit(False))).alias("ended"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in _CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in _CATEGORIES], outputCols=[f"{c}_vec" for c in _CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"{c}_vec" for c in _CATEGORIES], *_NUMBERS], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def holiday_finish_model(holidays: DataFrame, deals: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, dict]:
    """Fit on holidays whose planned end has passed, score the ones still open.

    The as-of date is the latest holiday start in the data. Holidays planned to end by
    then have a known outcome (ended or not) and form the training set; a hash of
    ``deal_rk`` holds out ``holdout`` of them to measure the area under the ROC
    curve. Returns every open holiday, also overdue ones and those without a planned end,
    with ``finish_probability``, ``will_finish`` and ``heldout_auc``, and the metrics.
    """
    # Features feed the fit, the evaluation and the scoring: derive them once.
    features = materialize(holiday_features(holidays, deals))
    as_of = features.agg(F.max("loan_holiday_start_date")).first()[0]
    known = features.filter(F.col("loan_holiday_finish_date") <= F.lit(as_of)).withColumn("label", F.col("ended").cast("double"))
    held = F.coalesce(deal_sample(F.col("deal_rk"), holdout, seed=29), F.lit(False))
    train, test = known.filter(~held), known.filter(held)
    fitted = fit_for_tasks(_pipeline(), train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(fitted.transform(test))
    metrics = {"as_of": as_of, "heldout_auc": auc}
    log.info("holiday finish model: %s", metrics)
    open_ones = features.filter(~F.col("ended"))
    scored = fitted.transform(open_ones).withColumn("finish_probability", vector_to_array("probability")[1])
    return (
        scored.select(
            "deal_rk", "loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date", "finish_probability",
            (F.col("finish_probability") >= 0.5).alias("will_finish"), F.lit(auc).alias("heldout_auc"),
        ),
        metrics,
    )


# ------------------------------------------------------------------ client matching

# Latin letters that look like Cyrillic ones (lower case), and the Cyrillic letters
# they stand for, in the same order.
LOOKALIKE_LATIN = "aceopxykmthb"
LOOKALIKE_CYRILLIC = "асеорхукмтнв"
# Placeholder used for unknown birth dates.
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

_MATCH_FEATURES = ["name_similarity", "same_birth_date", "birth_dates_known", "same_region", "same_type"]


def normalized_name(column: Column) -> Column:
    """Lower case, Latin look-alikes as Cyrillic, no quotes or punctuation, single spaces."""
    text = F.translate(F.lower(column), LOOKALIKE_LATIN, LOOKALIKE_CYRILLIC)
    text = F.regexp_replace(text, r"[«»\"'.,()]", " ")
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def client_profiles(history: DataFrame) -> DataFrame:
    """One row per client key from its latest version, with normalised attributes."""
    latest = history.filter(F.col("client_rk").isNotNull()).groupBy("client_rk").agg(
        F.max_by(
            F.struct("client_name", "client_type_cd", "inn", "birth_date", "region_cd"),
            F.struct("effective_from_date", "processed_dttm"),
        ).alias("__v")
    )
    tax = F.regexp_replace(F.col("__v.inn"), r"\s", "")
    birth = F.col("__v.birth_date")
    return latest.select(
        "client_rk",
        normalized_name(F.col("__v.client_name")).alias("name"),
        F.upper(F.trim(F.col("__v.client_type_cd"))).alias("type"),
        F.when(tax != "", tax).alias("tax_number"),
        F.when(birth != F.to_date(F.lit(PLACEHOLDER_BIRTH_DATE)), birth).alias("birth_date"),
        F.trim(F.col("__v.region_cd")).alias("region"),
    )


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """All client pairs sharing a blocking key: the same name, tax number, or birth date and surname.

    Every two clients of a block are a pair, so the result grows with the square of a block's size.
    """
    first_word = F.split(F.col("name"), " ").getItem(0)
    blocks = (
        profiles.select("client_rk", F.concat(F.lit("n:"), F.col("name")).alias("block"))
        .unionByName(profiles.select("client_rk", F.concat(F.lit("t:"), F.col("tax_number")).alias("block")))
        .unionByName(
            profiles.select("client_rk", F.concat(F.lit("b:"), F.col("birth_date").cast("string"), F.lit(" "), first_word).alias("block"))
        )
        .filter(F.col("block").isNotNull())
    )
    other = blocks.select(F.col("client_rk").alias("client_rk_b"), "block")
    return (
        blocks.withColumnRenamed("client_rk", "client_rk_a")
        .join(other, "block")
        .filter(F.col("client_rk_a") < F.col("client_rk_b"))
        .select("client_rk_a", "client_rk_b")
        .distinct()
    )


def pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    a = profiles.select(*[F.col(c).alias(f"{c}_a") for c in profiles.columns])
    b = profiles.select(*[F.col(c).alias(f"{c}_b") for c in profiles.columns])
    joined = pairs.join(a, "client_rk_a").join(b, "client_rk_b")
    longest = F.greatest(F.length("name_a"), F.length("name_b"), F.lit(1))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("double")

    return joined.select(
        "client_rk_a", "client_rk_b",
        (F.lit(1.0) - F.levenshtein(F.coalesce("name_a", F.lit("")), F.coalesce("name_b", F.lit(""))) / longest).alias("name_similarity"),
        flag(F.col("birth_date_a") == F.col("birth_date_b")).alias("same_birth_date"),
        flag(F.col("birth_date_a").isNotNull() & F.col("birth_date_b").isNotNull()).alias("birth_dates_known"),
        flag(F.col("region_a") == F.col("region_b")).alias("same_region"),
        flag(F.col("type_a") == F.col("type_b")).alias("same_type"),
        (F.col("tax_number_a") == F.col("tax_number_b")).alias("same_tax_number"),
    )


def client_match_model(history: DataFrame, holdout: float = 0.2) -> tuple[DataFrame, dict]:
    """Score candidate client pairs by how likely they denote the same person or company.

    Pairs whose two tax numbers are both known are labelled (equal numbers: same
    taxpayer) and train a logistic regression on name similarity, birth date, region
    and type; a hash of the pair holds out ``holdout`` of them for the area under the
    ROC curve. Every candidate pair is scored, including those without tax numbers.
    """
    profiles = client_profiles(history)
    features = materialize(pair_features(candidate_pairs(profiles), profiles))
    labelled = features.filter(F.col("same_tax_number").isNotNull()).withColumn("label", F.col("same_tax_number").cast("double"))
    held = deal_sample(F.xxhash64("client_rk_a", "client_rk_b"), holdout, seed=31)
    assembler = VectorAssembler(inputCols=_MATCH_FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    fitted = fit_for_tasks(Pipeline(stages=[assembler, model]), labelled.filter(~held))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        fitted.transform(labelled.filter(held))
    )
    metrics = {"heldout_auc": auc}
    log.info("client match model: %s", metrics)
    scored = fitted.transform(features).withColumn("match_probability", vector_to_array("probability")[1])
    return (
        scored.select(
            "client_rk_a", "client_rk_b", "name_similarity", "same_birth_date", "same_tax_number", "match_probability",
            (F.col("match_probability") >= 0.5).alias("is_match"),
        ),
        metrics,
    )
