"""Logistic regression on purchase history to predict a customer's propensity to buy in a category next quarter."""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.operators.candidates import drop_placeholder_user
from offerlab.operators.ratings import bought_pairs, purchases
from offerlab.runtime import broadcast_if_small, materialize

QUARTER = timedelta(days=92)
INTERCEPT = "intercept"

_POPULAR_ITEMS_PER_SLOT = 10
_REG_PARAM = 1e-4

# Rates are purchases per quarter over the user's observed period within the past year, so they do not
# depend on the length of the history.
_FEATURES = {
    "is_new": "int(is_new)",
    "rate": "ln(0.1 + n_year / quarters)",
    "last_quarter": "ln(1 + n_quarter)",
    "silence": "IF(is_new, 0, ln(7 + least(silent_days, 365)))",
    "user_rate": "ln(1 + user_year / quarters)",
    "user_last_quarter": "ln(1 + user_quarter)",
    "user_silence": "ln(7 + least(user_silent_days, 365))",
    "popularity": "ln(0.001 + reach)",
    "popularity_if_new": "IF(is_new, ln(0.001 + reach), 0)",
    "user_rate_if_new": "IF(is_new, ln(1 + user_year / quarters), 0)",
}


def build_propensity_features(
    transactions: DataFrame, cutoff: date, k: int = OFFERS_PER_USER
) -> DataFrame:
    """Build features for each candidate pair using only cardholder purchases before ``cutoff``.

    A user's candidates are all items they have purchased, plus the top ``k`` unpurchased items among the ``10 * k``
    most popular. Unpurchased items differ only in popularity, so the remaining ones would score lower.
    """
    history = drop_placeholder_user(purchases(transactions)).filter(
        F.col("txn_date") < cutoff
    )
    age_days = F.datediff(F.lit(cutoff), "txn_date")
    pair_stats = materialize(
        history.groupBy("user_id", "item_id").agg(
            F.count_if(age_days <= 366).alias("n_year"),
            F.count_if(age_days <= QUARTER.days).alias("n_quarter"),
            F.min(age_days).alias("silent_days"),
            F.max(F.when(age_days <= 366, age_days)).alias("known_days"),
        )
    )
    user_stats = materialize(
        pair_stats.groupBy("user_id").agg(
            F.sum("n_year").alias("user_year"),
            F.sum("n_quarter").alias("user_quarter"),
            F.min("silent_days").alias("user_silent_days"),
            (
                F.greatest(F.max("known_days"), F.lit(QUARTER.days / 2)) / QUARTER.days
            ).alias("quarters"),
            F.collect_list("item_id").alias("own"),
        )
    )
    n_active = max(1, user_stats.filter("user_quarter > 0").count())
    item_stats = materialize(
        pair_stats.groupBy("item_id").agg(
            (F.count_if(F.col("n_quarter") > 0) / n_active).alias("reach")
        )
    )
    popular_ids = [
        row.item_id
        for row in item_stats.orderBy(F.desc("reach"), "item_id").take(
            _POPULAR_ITEMS_PER_SLOT * k
        )
    ]
    unpurchased_ids = F.slice(
        F.array_except(F.lit(popular_ids).cast("array<bigint>"), "own"), 1, k
    )
    new_pairs = user_stats.select(
        "user_id", F.explode(unpurchased_ids).alias("item_id")
    ).selectExpr("*", "0 n_year", "0 n_quarter")
    candidates = pair_stats.unionByName(new_pairs, allowMissingColumns=True).withColumn(
        "is_new", F.isnull("silent_days")
    )
    enriched = candidates.join(user_stats.drop("own"), "user_id").join(
        broadcast_if_small(item_stats), "item_id"
    )
    return enriched.selectExpr(
        "user_id",
        "item_id",
        *(f"double({expr}) {name}" for name, expr in _FEATURES.items()),
    )


def fit_propensity(transactions: DataFrame, cutoff: date) -> dict[str, float]:
    """Fit and return feature weights, with labels from the last quarter and features from the history before it.

    Data on or after ``cutoff`` is ignored. If either class has no examples, all pairs get the smoothed base rate.
    """
    label_start = cutoff - QUARTER
    positives = bought_pairs(
        transactions.filter(
            (F.col("txn_date") >= label_start) & (F.col("txn_date") < cutoff)
        )
    )
    examples = build_propensity_features(transactions, label_start).join(
        positives.withColumn("label", F.lit(1)), positives.columns, "left"
    )
    examples = materialize(
        examples.select(
            F.array(*_FEATURES).alias("inputs"), F.zeroifnull("label").alias("label")
        )
    )
    n_positive, n_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_positive and n_negative):
        return {INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
    model = LogisticRegression(regParam=_REG_PARAM).fit(
        examples.withColumn("features", array_to_vector("inputs"))
    )
    return {
        INTERCEPT: model.intercept,
        **dict(zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)),
    }


def predict_top_purchases(
    transactions: DataFrame,
    cutoff: date,
    weights: dict[str, float],
    k: int = OFFERS_PER_USER,
) -> DataFrame:
    """Predict each user's top ``k`` items for the quarter from ``cutoff`` as (user_id, position, item_id, probability)."""
    logit = sum(
        (F.col(name) * weights[name] for name in _FEATURES if name in weights),
        F.lit(weights[INTERCEPT]),
    )
    scored = build_propensity_features(transactions, cutoff, k).withColumn(
        "probability", 1 / (1 + F.exp(-logit))
    )
    position = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("probability"), "item_id")
    )
    return scored.select(
        "user_id", position.alias("position"), "item_id", "probability"
    ).filter(f"position <= {k}")
