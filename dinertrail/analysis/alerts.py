"""Detect spikes in each store's daily order failure rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from dinertrail.analysis.engagement import filter_known_outcomes
from dinertrail.analysis.outcomes import count_outcomes, aggregate_by_order
from dinertrail.analysis.significance import ALPHA, with_q_values
from dinertrail.functions.distributions import binomial_upper_tail
from dinertrail.functions.times import utc_date


def detect_store_failure_spikes(
    events: DataFrame,
    baseline_days: int = 28,
    min_baseline_orders: int = 20,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each store's daily failures against its trailing baseline, controlling the false discovery rate at ``alpha``.

    Only orders with a known outcome are counted, by UTC start date. ``p_value`` is the probability of at least the
    observed number of failures at ``usual_rate``. That rate is smoothed towards 0.5 so a baseline with no failures
    does not give a failure zero probability. Days whose baseline has fewer than ``min_baseline_orders`` are skipped.
    """
    # A store has at most one row per day, so the window partition size is bounded by the number of days.
    baseline_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-baseline_days, -1)
    )
    test_results = (
        filter_known_outcomes(
            aggregate_by_order(events, order_date=utc_date(F.min("datetime")))
        )
        .dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", "order_date")
        .agg(*count_outcomes())
        .drop("succeeded")
        .withColumn("baseline_orders", F.sum("orders").over(baseline_window))
        .withColumn(
            "usual_rate",
            (F.sum("failed").over(baseline_window) + 0.5)
            / (col("baseline_orders") + 1),
        )
        .filter(col("baseline_orders") >= min_baseline_orders)
        .withColumn(
            "p_value",
            binomial_upper_tail(col("failed"), col("orders"), col("usual_rate")),
        )
    )
    return with_q_values(test_results, "store_id", "order_date").withColumn(
        "alert", col("q_value") < alpha
    )
