"""Jobs that load the warehouse table and then build reports from the stored data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dinertrail.analysis.funnel import funnel_lines
from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.functions.times import week_start
from dinertrail.operators.cleaning import clean
from dinertrail.operators.labelling import ClickRule
from dinertrail.operators.reshape import constant_table, union_by_name
from dinertrail.operators.skew import salted_join, summarise
from dinertrail.plans.batch_load import Lookups, flatten_for_load, load_flat_exports
from dinertrail.plans.bucket_load import load_inbox
from dinertrail.plans.maintenance import OrderStateStore
from dinertrail.plans.studies import refresh_dashboard
from dinertrail.sources.bucket import Bucket
from dinertrail.storage.loads import VersionedTable
from dinertrail.storage.scratch import intermediates_released, materialize
from dinertrail.storage.warehouse import Warehouse

_WEEKLY_FUNNEL_SCHEMA = "load_week date, process string, counts bigint, stored_rows bigint, clean_rows bigint"


def funnel_with_totals(events: DataFrame) -> DataFrame:
    """Return the six funnel stages with total row counts before (``stored_rows``) and after (``clean_rows``) cleaning."""
    count_inputs = {"stored_rows": events, "clean_rows": clean(events)}
    return funnel_lines(events).withColumns(
        {name: df.agg(count("*")).scalar() for name, df in count_inputs.items()}
    )


def load_weekly(
    raw_events: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    report_dir: str,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Load the exports week by week, joining to the merged orders to avoid join fan-out.

    Each export is assigned to the week of its earliest ``export_date``. Writes the current ``orders``, the cumulative
    ``funnel`` after each week, and finally the ``dashboard`` to ``report_dir``. Reloading a week is a no-op.

    Returns:
        The stored funnels, with ``load_week`` set to the Monday of each week.
    """
    spark = raw_events.sparkSession
    order_store = OrderStateStore(raw_events.sparkSession, f"{report_dir}/orders")
    order_store.merge(lookups.orders, lookups.sessions)
    current_lookups = Lookups(*order_store.listings(), lookups.rules)
    funnels = []
    with intermediates_released():
        export_weeks = materialize(
            summarise(
                raw_events, ["source_file"], load_week=week_start(F.min("export_date"))
            )
        )
        events_with_week = salted_join(
            flatten_for_load(raw_events, site),
            export_weeks,
            ["source_file"],
            ["event_seq"],
        )
        events_by_week = materialize(events_with_week, partition_by=["load_week"])
        for (week,) in sorted(export_weeks.select("load_week").distinct().collect()):
            load = load_flat_exports(
                events_by_week.filter(col("load_week") == week),
                lambda: current_lookups,
                warehouse,
                site,
            )
            funnel_table = VersionedTable(spark, f"{report_dir}/funnel/{week}")
            if load.is_needed or not funnel_table.exists():
                funnel_table.replace(
                    funnel_with_totals(warehouse.read()).withColumn(
                        "load_week", lit(week)
                    )
                )
            funnels.append(funnel_table.read())
    if funnels:
        refresh_dashboard(warehouse.read(), f"{report_dir}/dashboard")
    return union_by_name([constant_table(spark, [], _WEEKLY_FUNNEL_SCHEMA), *funnels])


def onboard_site(
    site: Site, bucket: Bucket, warehouse: Warehouse, rules: Sequence[ClickRule]
) -> DataFrame:
    """Load a site's bucket using only its config, validating extract headers, then save and return its funnel."""
    load_inbox(bucket, warehouse, rules, site, check_headers=True)
    return warehouse.report("funnel").replace(funnel_with_totals(warehouse.read()))
