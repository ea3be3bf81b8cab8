"""Customer retention and identity resolution. A customer can have several browser-scoped visitor ids over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
)

from dinertrail.config import VISITOR_ID_COLUMN
from dinertrail.functions.times import utc_date, week_start
from dinertrail.operators.components import SMALL_GRAPH_EDGES, connected_components
from dinertrail.operators.skew import salted_join, summarise
from dinertrail.storage.scratch import materialize


def recurring_customers(events: DataFrame) -> DataFrame:
    """Count visitor ids per customer. Customers with more than one are recurring and counted in ``recurring_total``."""
    customers = materialize(
        events.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(count_distinct(VISITOR_ID_COLUMN).alias("visitors"))
        .withColumn("is_recurring", col("visitors") > 1)
    )
    return customers.withColumn(
        "recurring_total", customers.agg(count_if("is_recurring")).scalar()
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Group customers into cohorts by first-seen week and compute retention 0, 1, 2 and more weeks later."""
    # Both the per-customer set and the per-cohort window partition are bounded by the number of weeks.
    active_weeks = (
        events.filter(isnotnull("customer_id") & isnotnull("datetime"))
        .groupBy("customer_id")
        .agg(collect_set(week_start(utc_date("datetime"))).alias("weeks"))
    )
    return (
        active_weeks.select(
            array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("customers") / col("cohort_size"))
    )


def cluster_visitor_ids(
    events: DataFrame, small_graph_edges: int = SMALL_GRAPH_EDGES
) -> DataFrame:
    """Cluster visitor ids transitively linked by shared customers, using the lowest visitor id as the cluster id.

    Each customer's lowest visitor id is the anchor that their other ids link to. This adds at most one edge per
    visitor-customer pair and keeps the many customers with a single id out of the graph.
    """
    links = materialize(
        events.filter(isnotnull(VISITOR_ID_COLUMN))
        .select(VISITOR_ID_COLUMN, "customer_id")
        .distinct()
    )
    anchors = summarise(links, ["customer_id"], anchor=F.min(VISITOR_ID_COLUMN))
    edges = salted_join(links, anchors, ["customer_id"], [VISITOR_ID_COLUMN])
    components = connected_components(
        edges.select(VISITOR_ID_COLUMN, "anchor").toDF("a", "b"), small_graph_edges
    )

    visitors = materialize(
        edges.groupBy(VISITOR_ID_COLUMN)
        .agg(count_if(col("anchor") == col(VISITOR_ID_COLUMN)).alias("customers"))
        .join(
            components.withColumnRenamed("vertex", VISITOR_ID_COLUMN),
            VISITOR_ID_COLUMN,
            "left",
        )
        .withColumn("component", coalesce("component", VISITOR_ID_COLUMN))
    )
    clusters = summarise(
        visitors,
        ["component"],
        cluster_id=F.min(VISITOR_ID_COLUMN),
        cluster_visitors=count("*"),
        cluster_customers=F.sum("customers"),
    )
    return salted_join(visitors, clusters, ["component"], [VISITOR_ID_COLUMN]).drop(
        "customers", "component"
    )
