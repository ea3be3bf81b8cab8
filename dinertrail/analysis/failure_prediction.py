"""Predict order failures from diner activity on the menu page.

Later pages are deliberately excluded from the features: by the time a diner reaches them, the outcome is largely
known and it is too late to intervene.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log1p,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from dinertrail.analysis.engagement import filter_known_outcomes
from dinertrail.analysis.outcomes import aggregate_by_order
from dinertrail.config import FAILED, MENU_PAGE, SCROLLING_LABEL
from dinertrail.functions.aggregates import sum_engagement_seconds
from dinertrail.functions.times import MICROS_PER_SECOND, utc_date
from dinertrail.storage.scratch import materialize

HOLDOUT_START_DATE = datetime.date(2024, 1, 15)

# Menu-page click types, matched by label substring. Each yields two features: click count and engagement time.
_CLICK_TYPE_PATTERNS = {
    "any": "",
    "scrolling": SCROLLING_LABEL,
    "backing_out": "btn_back_from",
    "adding": "add",
    "searching": "btn_to_search",
    "to_tab": "btn_to_tab",
}
_NUMERIC_FEATURES = (
    *(
        f"{click_type}_{measure}"
        for click_type in _CLICK_TYPE_PATTERNS
        for measure in ("clicks", "seconds")
    ),
    "menu_events",
    "menu_span_seconds",
    "customer_count",
)
_CATEGORICAL_FEATURES = ("member_type", "login_status", "store_id")

# Feature hashing keeps the model size fixed regardless of the number of stores, and supports scoring unseen stores.
_NUM_HASHED_FEATURES = 2**14

_REG_PARAM = 0.02
_NUM_SCORE_BINS = 10_000


def build_order_features(events: DataFrame) -> DataFrame:
    """Return one row per order with its features, ``session_status`` and ``first_day``, even if the outcome is unknown."""
    is_menu_page = col("uri") == MENU_PAGE
    menu_time = when(is_menu_page, unix_micros("datetime"))
    agg_exprs = {
        "first_day": utc_date(F.min("datetime")),
        "menu_events": count_if(is_menu_page),
        "menu_span_seconds": (F.max(menu_time) - F.min(menu_time)) / MICROS_PER_SECOND,
    }
    for click_type, pattern in _CLICK_TYPE_PATTERNS.items():
        is_match = is_menu_page & col("css_path_labeled").contains(pattern)
        agg_exprs |= {
            f"{click_type}_clicks": count_if(is_match),
            f"{click_type}_seconds": sum_engagement_seconds(is_match),
        }
    return aggregate_by_order(events, **agg_exprs).withColumns(
        {name: log1p(greatest(name, lit(0))) for name in _NUMERIC_FEATURES}
    )


def _hash_features(orders: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(orders)


def train_model(orders: DataFrame, model_path: str) -> None:
    """Fit a regularized logistic regression on orders labelled by ``failed``, and save it to a new path."""
    examples = _hash_features(orders).select(
        "features", col("failed").cast("double").alias("label")
    )
    LogisticRegression(regParam=_REG_PARAM, family="binomial", tol=1e-4).fit(
        examples
    ).save(model_path)


def score_orders(orders: DataFrame, model_path: str) -> DataFrame:
    """Score rows from ``build_order_features`` with the saved model, adding a ``failure_probability`` column."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _hash_features(orders)
    )
    return predictions.select(
        *orders.columns,
        vector_to_array(col("probability"))[1].alias("failure_probability"),
    )


def predict_failures(
    events: DataFrame,
    model_path: str,
    holdout_start: datetime.date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Score all orders with a known outcome, training on those that started before ``holdout_start``.

    If the training set is empty, no model is saved and every order gets a probability of 0.5.
    """
    orders = materialize(
        filter_known_outcomes(build_order_features(events)).withColumns(
            {
                "failed": col("session_status") == FAILED,
                "held_out": (col("first_day") >= holdout_start).eqNullSafe(True),
            }
        )
    )
    training_orders = orders.filter("NOT held_out")
    if training_orders.isEmpty():
        predictions = orders.withColumn("failure_probability", lit(0.5))
    else:
        train_model(training_orders, model_path)
        predictions = score_orders(orders, model_path)
    return predictions.select("order_id", "failed", "held_out", "failure_probability")


def held_out_quality(predictions: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: failure rate, mean predicted probability, Brier score and ROC AUC.

    For the AUC, probabilities are grouped into 10,000 bins to bound the number of rows that must be sorted.
    """
    probability = col("failure_probability")
    outcome = col("failed").cast("double")
    score_bins = (
        predictions.filter("held_out")
        .groupBy("held_out", floor(probability * _NUM_SCORE_BINS).alias("band"))
        .agg(
            F.sum(outcome).alias("failures"),
            F.sum(1 - outcome).alias("successes"),
            F.sum(probability).alias("probability"),
            F.sum((probability - outcome) ** 2).alias("squared_error"),
        )
        .withColumn(
            "successes_up_to",
            F.sum("successes").over(Window.partitionBy("held_out").orderBy("band")),
        )
    )
    order_count = F.sum("failures") + F.sum("successes")
    concordant_pairs = F.sum(
        col("failures") * (col("successes_up_to") - col("successes") / 2)
    )
    return score_bins.agg(
        zeroifnull(order_count).cast("bigint").alias("orders"),
        try_divide(F.sum("failures"), order_count).alias("failure_rate"),
        try_divide(F.sum("probability"), order_count).alias("mean_probability"),
        try_divide(F.sum("squared_error"), order_count).alias("brier_score"),
        try_divide(concordant_pairs, F.sum("failures") * F.sum("successes")).alias(
            "area_under_roc"
        ),
    )
