"""Load the exports in a bucket's inbox into the warehouse.

Exports are transformed independently, within one Spark job and one atomic load. An export is identified by its
path and content, so one committed just before a crash is not loaded again, while a corrected file with the same
name is. Each run writes its full report as a new version of the warehouse's ``loads`` report.
"""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.functions.aggregates import sum_engagement_msec
from dinertrail.operators.labelling import ClickRule
from dinertrail.operators.reshape import union_by_name
from dinertrail.operators.stitching import PER_EXPORT
from dinertrail.plans.batch_load import Lookups, materialize_audience
from dinertrail.schemas import ENRICHED_EVENT
from dinertrail.session import run_concurrently
from dinertrail.sources.bucket import INBOX, Bucket
from dinertrail.sources.exports import Exports
from dinertrail.sources.extracts import EXTRACT_FOLDERS, Extracts
from dinertrail.storage.ledger import ExportLoad
from dinertrail.storage.scratch import intermediates_released
from dinertrail.storage.warehouse import Warehouse

EXPORT_NAME_PATTERN = "site events"

_log = logging.getLogger(__name__)


def load_inbox(
    bucket: Bucket,
    warehouse: Warehouse,
    rules: Sequence[ClickRule],
    site: Site = DEFAULT_SITE,
    check_headers: bool = False,
) -> DataFrame:
    """Run the main load: ingest every readable export, then archive it. Unreadable exports stay in the inbox.

    Returns one row per export with its ``status`` (``loaded`` or ``failed``), its ``error`` and its row counts.

    Args:
        check_headers: List extracts with missing headers in the ``missing_headers`` report, and fail before loading
            anything if a required header is missing from every extract.
    """
    with intermediates_released():
        files = bucket.files([INBOX, *EXTRACT_FOLDERS])

        def read_extracts() -> Extracts:
            extracts = Extracts(files, site=site, store=warehouse.beside("extracts"))
            if check_headers:
                extracts.require_essential_headers()
                if (
                    missing_count := warehouse.report("missing_headers")
                    .replace(extracts.missing_headers())
                    .count()
                ):
                    _log.warning(
                        "extracts lack %d header(s); the report 'missing_headers' names them",
                        missing_count,
                    )
            return extracts

        exports, loaded_rows = _store(
            files.filter(_in_inbox()), read_extracts, warehouse, rules, site
        )
        report = _store_report(_build_report(exports, loaded_rows), warehouse)
        bucket.archive(exports.readable())
        return report


def load_backup(
    bucket: Bucket,
    warehouse: Warehouse,
    rules: Sequence[ClickRule],
    name_pattern: str = EXPORT_NAME_PATTERN,
    site: Site = DEFAULT_SITE,
    retire: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Run the fallback load: ingest exports matching ``name_pattern``, using all CSV extracts, even outdated ones.

    Returns the same report as ``load_inbox``, plus a ``skipped`` row for each non-matching file in the inbox.

    Args:
        name_pattern: A regular expression matched against the start of an export's path within the inbox.
        retire: Callback that removes loaded exports from the inbox. It is called only after their rows are committed,
            with a DataFrame for ``Bucket.for_each_unchanged``. Defaults to archiving them.
    """
    with intermediates_released():
        files = bucket.files([INBOX, *EXTRACT_FOLDERS])
        matches_pattern = col("object_path").rlike(rf"\A{INBOX}(?:{name_pattern})")
        skipped = files.filter(_in_inbox() & ~matches_pattern).select(
            "object_path", lit("skipped").alias("status")
        )
        read_extracts = functools.partial(
            Extracts,
            files,
            [".csv"],
            subfolders=True,
            site=site,
            store=warehouse.beside("extracts"),
        )
        exports, loaded_rows = _store(
            files.filter(matches_pattern), read_extracts, warehouse, rules, site
        )
        report = _store_report(
            union_by_name([_build_report(exports, loaded_rows), skipped]).fillna(0),
            warehouse,
        )
        (retire or bucket.archive)(exports.readable())
        return report


def _in_inbox() -> Column:
    return col("object_path").startswith(INBOX)


def _store(
    files: DataFrame,
    read_extracts: Callable[[], Extracts],
    warehouse: Warehouse,
    rules: Sequence[ClickRule],
    site: Site,
) -> tuple[Exports, DataFrame]:
    """Parse the exports and append those not yet in the warehouse. Returns the exports and the appended rows."""

    def prepare_load() -> tuple[Exports, ExportLoad, DataFrame | None]:
        exports = Exports(files)
        digests = exports.readable().select(
            col("object_path").alias("source_file"), col("sha256").alias("digest")
        )
        load = ExportLoad(warehouse, digests, replace=False)
        audience = (
            materialize_audience(load.new_rows(exports.events), site, PER_EXPORT)
            if load.is_needed
            else None
        )
        return exports, load, audience

    # An initial load is known to need the extracts, so parse them concurrently.
    get_extracts = functools.cache(read_extracts)
    steps = [prepare_load] if warehouse.exists() else [prepare_load, get_extracts]
    (exports, load, audience), *_ = run_concurrently(
        warehouse.spark, operator.call, steps
    )
    if audience is None:
        return exports, warehouse.read().limit(0)
    enriched = Lookups(get_extracts().orders, get_extracts().sessions, rules).enrich(
        audience, PER_EXPORT
    )
    rows = enriched.select(
        "source_file", col("event_seq").alias("row_no"), *ENRICHED_EVENT.names
    )
    return exports, load.append(
        rows, number_by=["source_file", "row_no", "session_status"]
    )


def _store_report(report: DataFrame, warehouse: Warehouse) -> DataFrame:
    stored_report = warehouse.report("loads").replace(report)
    if failed_count := stored_report.filter("status = 'failed'").count():
        _log.warning(
            "cannot read %d export(s); the report 'loads' names each with its error",
            failed_count,
        )
    return stored_report


def _build_report(exports: Exports, loaded_rows: DataFrame) -> DataFrame:
    """Build the per-export load report. ``rows_loaded`` and the metrics after it cover only rows added by this run."""
    load_metrics = loaded_rows.groupBy(col("source_file").alias("object_path")).agg(
        count("*").alias("rows_loaded"),
        count_distinct("order_id").alias("orders"),
        count_distinct("css_path_labeled").alias("labels"),
        sum_engagement_msec().alias("engagement_msec"),
    )
    status = when(isnull("error"), "loaded").otherwise("failed").alias("status")
    files = exports.files.select("object_path", status, "error", "rows_read")
    return files.join(load_metrics, "object_path", "left").fillna(0)
