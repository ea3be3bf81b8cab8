"""Import a bucket's files into the data directory tables that the checks and the backfill read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    timestamp_seconds,
)

from dinertrail.config import DEFAULT_SITE, Site
from dinertrail.functions.times import utc_date
from dinertrail.operators.ordering import SortedGroups, running_sum
from dinertrail.operators.skew import look_up
from dinertrail.schemas import TABLES
from dinertrail.sources.bucket import ARCHIVE, INBOX, Bucket
from dinertrail.sources.exports import Exports
from dinertrail.sources.extracts import EXTRACT_FOLDERS, Extracts
from dinertrail.storage.loads import publish


def import_bucket(
    bucket: Bucket, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Import all exports, including archived ones, and the current extracts.

    Also writes and returns a table of unreadable exports. The bucket is not modified. ``event_seq`` numbers events
    across all exports in upload order.
    """
    files = bucket.files([ARCHIVE, INBOX, *EXTRACT_FOLDERS])
    path = col("object_path")
    exports = Exports(files.filter(path.startswith(ARCHIVE) | path.startswith(INBOX)))
    extracts = Extracts(files, site=site, store=f"{data_dir}/extracts")
    snapshot_dates = files.select(path, _file_date().alias("snapshot_date"))
    listings = {"order_status": extracts.orders, "order_sessions": extracts.sessions}
    dated_listings = {
        name: look_up(df, snapshot_dates, ["object_path"], ["order_id"])
        for name, df in listings.items()
    }
    for name, df in {
        "raw_events": _build_raw_events(exports),
        **dated_listings,
    }.items():
        publish(df.select(*TABLES[name].names), f"{data_dir}/{name}")
    return publish(exports.unreadable(), f"{data_dir}/unreadable_exports")


def _file_date() -> Column:
    """Parse the date from the file name (2024-02-27 or 24-02-27), falling back to the upload date."""
    date_str = regexp_extract("object_path", r"(\d\d-\d\d-\d\d)[^/]*\z", 1)
    return coalesce(
        concat(lit("20"), date_str).try_cast("date"),
        utc_date(timestamp_seconds("modified_sec")),
    )


def _build_raw_events(exports: Exports) -> DataFrame:
    by_upload_time = SortedGroups(
        exports.files, [], [col("modified_sec"), col("object_path")]
    )
    file_offsets = by_upload_time.with_folds(
        exports.files, rows_up_to=running_sum(col("rows_read"))
    ).select(
        col("object_path").alias("source_file"),
        _file_date().alias("export_date"),
        (col("rows_up_to") - col("rows_read")).alias("rows_before"),
    )
    events_with_offsets = look_up(
        exports.events, file_offsets, ["source_file"], ["event_seq"]
    )
    return events_with_offsets.withColumn(
        "event_seq", col("rows_before") + col("event_seq")
    )
