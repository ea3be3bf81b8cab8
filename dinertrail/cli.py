"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dinertrail.analysis import queries as analysis_queries
from dinertrail.config import DEFAULT_SITE, SCROLLING_LABEL, Site
from dinertrail.operators import queries as operator_queries
from dinertrail.operators.cleaning import with_row_ids
from dinertrail.operators.labelling import ClickRule, load_default_rules, read_rules
from dinertrail.operators.reshape import constant_table
from dinertrail.plans import (
    batch_load,
    bucket_import,
    bucket_load,
    maintenance,
    reporting,
    studies,
)
from dinertrail.plans import queries as job_queries
from dinertrail.plans.batch_load import Lookups
from dinertrail.plans.held_events import HeldEventStore
from dinertrail.plans.staged_load import StagedLoad
from dinertrail.schemas import CLICK_RULES, ORDER_SESSIONS, RAW_EVENTS, WAREHOUSE_EVENTS
from dinertrail.session import build_session
from dinertrail.sources.bucket import INBOX, ORDER_FOLDER, SESSION_FOLDER, Bucket
from dinertrail.sources.inferred import EvolvingTable
from dinertrail.sources.tables import read_table
from dinertrail.sources.typed_csv import import_csv_table, read_csv
from dinertrail.storage.loads import FORMATS, publish
from dinertrail.storage.warehouse import EVENT_TABLE, Warehouse
from dinertrail.streaming.dedupe import DistinctEvents
from dinertrail.streaming.funnel import LiveFunnel
from dinertrail.streaming.ingest import Ingest
from dinertrail.streaming.order_fill import OrderFill
from dinertrail.streaming.runner import read_file_stream
from dinertrail.streaming.totals import HourlyEngagement, OrderOutcomes
from dinertrail.streaming.visits import Visits

QUERIES = {
    name: query
    for module in (operator_queries, job_queries, analysis_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job name to its class and the schemas of its input directories.
_STREAMS = {
    "distinct-events": (DistinctEvents, [RAW_EVENTS]),
    "funnel": (LiveFunnel, [WAREHOUSE_EVENTS]),
    "hourly-engagement": (HourlyEngagement, [RAW_EVENTS]),
    "order-fill": (OrderFill, [RAW_EVENTS]),
    "order-outcomes": (OrderOutcomes, [RAW_EVENTS, ORDER_SESSIONS]),
    "visits": (Visits, [RAW_EVENTS]),
}

_OPTIONS = {
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": sorted(_STREAMS)},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--bucket": {
        "required": True,
        "help": "folder with the inbox of exports and the order extracts",
    },
    "--rules": {
        "help": "click rules, as Parquet or as a .csv file, in place of those that ship with the package"
    },
    "--warehouse": {"required": True, "help": "folder that holds the datasets"},
    "--dataset": {"default": "ordering"},
    "--table": {"default": EVENT_TABLE},
    "--table-format": {
        "choices": list(FORMATS),
        "help": "file format of a new warehouse table; by default Parquet",
    },
    "--to-table": {
        "required": True,
        "help": "name of the new table, in the same dataset",
    },
    "--to-format": {"required": True, "choices": list(FORMATS)},
    "--orders": {
        "help": "look orders up in this result of merge-orders, so that repeated listings multiply no event"
    },
    "--up-to": {
        "type": datetime.date.fromisoformat,
        "required": True,
        "help": "last day whose arrivals are complete",
    },
    "--any-headers": {
        "action": "store_true",
        "help": "load even if an essential header is in no extract",
    },
    "--headers": {
        "type": json.loads,
        "help": "JSON object with the header of each column that has an unusual one",
    },
    "--site": {
        "type": lambda path: Site.from_json(Path(path).read_text(encoding="utf-8")),
        "default": DEFAULT_SITE,
        "help": "JSON file of site settings",
    },
    "--name-pattern": {
        "default": bucket_load.EXPORT_NAME_PATTERN,
        "help": "how the name of an export starts",
    },
    "--csv": {"required": True, "help": "CSV file or folder of enriched events"},
    "--time-zone": {"default": "UTC", "help": "zone of the times that name none"},
    "--seed": {"type": int, "default": 0, "help": "seed of the sample for the t-test"},
    "--length": {"type": int, "default": 20, "help": "how many elements to list"},
    "--label": {"default": SCROLLING_LABEL, "help": "the element whose rank is wanted"},
    "--out": {"required": True, "help": "folder for the job's results"},
    "--format": {
        "help": "append the result to --out through this Spark data source instead, such as json or orc"
    },
    "--inbox": {
        "required": True,
        "nargs": "+",
        "help": "folder in which Parquet files arrive, one per input",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    },
}

_COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], DataFrame | None], Sequence[str]
] = {}


def _register_command(*options: str):
    def register(command):
        _COMMANDS[command] = options
        return command

    return register


_TARGET_OPTIONS = ("--warehouse", "--dataset", "--table", "--table-format")


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.dataset, args.table, args.table_format)


def _lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    if args.orders is None:
        return Lookups.read(spark, args.data)
    rules = read_rules(read_table(spark, args.data, "click_rules"))
    return Lookups(*maintenance.OrderStateStore(spark, args.orders).listings(), rules)


def _read_events(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_table(spark, args.data, "warehouse_events")


def _create_repairs(
    spark: SparkSession, args: argparse.Namespace
) -> maintenance.Repairs:
    return maintenance.Repairs(_read_events(spark, args), args.out)


def _load_click_rules(spark: SparkSession, path: str | None) -> list[ClickRule]:
    if path is None:
        return load_default_rules()
    if path.endswith(".csv"):
        return read_rules(
            read_csv(spark, path, CLICK_RULES, lineSep=None, comment="#").fillna("")
        )
    return read_rules(spark.read.parquet(path))


@_register_command("--bucket", "--rules", *_TARGET_OPTIONS, "--site", "--any-headers")
def load_inbox(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the exports in a bucket's inbox and archive them."""
    bucket = Bucket(spark, args.bucket)
    rules = _load_click_rules(spark, args.rules)
    report = bucket_load.load_inbox(
        bucket, _warehouse(spark, args), rules, args.site, not args.any_headers
    )
    return report.orderBy("status", "object_path")


@_register_command("--bucket", "--rules", *_TARGET_OPTIONS, "--site")
def onboard_site(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load another site's bucket by its settings, and report its funnel and the headers that its extracts lack."""
    bucket = Bucket(spark, args.bucket)
    rules = _load_click_rules(spark, args.rules)
    return reporting.onboard_site(args.site, bucket, _warehouse(spark, args), rules)


@_register_command("--bucket", "--rules", *_TARGET_OPTIONS, "--name-pattern", "--site")
def load_backup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load only the exports with the expected name, against all CSV extracts."""
    bucket = Bucket(spark, args.bucket)
    rules = _load_click_rules(spark, args.rules)
    report = bucket_load.load_backup(
        bucket, _warehouse(spark, args), rules, args.name_pattern, args.site
    )
    return report.orderBy("status", "object_path")


@_register_command("--bucket", "--out")
def manifest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Record the size and SHA-256 of every input file in a bucket."""
    return publish(
        Bucket(spark, args.bucket).manifest([INBOX, ORDER_FOLDER, SESSION_FOLDER]),
        args.out,
    )


@_register_command("--bucket", "--rules", "--data", "--site")
def import_bucket(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a bucket's exports and extracts, and the click rules, as the input tables of a data folder."""
    publish(
        constant_table(
            spark, _load_click_rules(spark, args.rules), CLICK_RULES.toDDL()
        ),
        f"{args.data}/click_rules",
    )
    return bucket_import.import_bucket(Bucket(spark, args.bucket), args.data, args.site)


@_register_command("--data", "--orders", *_TARGET_OPTIONS, "--site")
def load_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backfill the warehouse from a table of raw events, stitching sessions across exports."""
    raw_events = read_table(spark, args.data, "raw_events")
    warehouse = _warehouse(spark, args)
    batch_load.load_all(raw_events, _lookups(spark, args), warehouse, args.site)
    return maintenance.compute_daily_totals(warehouse)


@_register_command("--data", "--orders", *_TARGET_OPTIONS, "--site")
def load_each(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each export of a table of raw events by itself, replacing those that have been corrected."""
    raw_events = read_table(spark, args.data, "raw_events")
    warehouse = _warehouse(spark, args)
    return (
        batch_load.load_each(raw_events, _lookups(spark, args), warehouse, args.site)
        .groupBy("fate")
        .count()
    )


@_register_command("--data", *_TARGET_OPTIONS, "--out", "--site")
def load_weekly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the orders, load week by week, and store the funnel after each load and the dashboard after the last."""
    raw_events = read_table(spark, args.data, "raw_events")
    lookups = Lookups.read(spark, args.data)
    return reporting.load_weekly(
        raw_events, lookups, _warehouse(spark, args), args.out, args.site
    )


@_register_command("--data", "--out", "--up-to", "--site")
def hold_unmatched(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Release the events whose order is listed by now, and hold the others."""
    held_store = HeldEventStore(spark, args.out, args.site)
    held_store.run(
        read_table(spark, args.data, "raw_events"),
        read_table(spark, args.data, "order_status"),
        args.up_to,
    )
    return held_store.held().groupBy("export_date").count()


@_register_command(*_TARGET_OPTIONS, "--to-table", "--to-format")
def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a warehouse table to another file format, and verify the copy."""
    _warehouse(spark, args).migrate(
        Warehouse(spark, args.warehouse, args.dataset, args.to_table, args.to_format)
    )


@_register_command("--data", "--out", "--site")
def load_staged(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run or resume the load stage by stage, and account for every export's rows."""
    raw_events = read_table(spark, args.data, "raw_events")
    staged_load = StagedLoad(spark, args.out, args.site)
    staged_load.run(raw_events, Lookups.read(spark, args.data))
    return staged_load.account(raw_events)


@_register_command("--bucket", "--out")
def load_inferred(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the inbox's exports as they are, with detected columns and types."""
    table = EvolvingTable(spark, args.out)
    table.load(Bucket(spark, args.bucket).files([INBOX]))
    return table.describe()


@_register_command(
    "--inbox", "--data", "--orders", *_TARGET_OPTIONS, "--out", "--every", "--site"
)
def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append arriving files of raw events to the warehouse."""
    (inbox,) = args.inbox
    job = Ingest(
        args.out, _warehouse(spark, args), lambda: _lookups(spark, args), args.site
    )
    job.start(
        read_file_stream(spark, inbox, RAW_EVENTS), every=args.every
    ).awaitTermination()


@_register_command("job", "--inbox", "--out", "--every", "--site")
def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from arriving files."""
    job_cls, schemas = _STREAMS[args.job]
    streams = [
        read_file_stream(spark, input_dir, schema)
        for input_dir, schema in zip(args.inbox, schemas, strict=True)
    ]
    job_cls(spark, args.out, args.site).start(
        *streams, every=args.every
    ).awaitTermination()


@_register_command("--data", "--out", "--site")
def validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Divide the raw events into valid and quarantined ones."""
    _, quarantined_df = maintenance.quarantine_events(
        read_table(spark, args.data, "raw_events"), args.out, args.site
    )
    return quarantined_df.groupBy("reasons").count()


@_register_command("--data", "--out")
def merge_orders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge order and session extracts into a table with one current row per order."""
    orders, sessions = (
        read_table(spark, args.data, name)
        for name in ("order_status", "order_sessions")
    )
    return maintenance.OrderStateStore(spark, args.out).merge(orders, sessions)


@_register_command("--data", "--out")
def repair_outcomes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give stored events the latest outcome of their order."""
    merged_df = _create_repairs(spark, args).merge_late_outcomes(
        read_table(spark, args.data, "order_sessions")
    )
    return merged_df.groupBy("changed").count()


@_register_command("--data", "--out")
def repair_copies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove the copies that retried loads and twice-listed orders left among stored events."""
    return _create_repairs(spark, args).remove_copies().groupBy("copies").count()


@_register_command("--data", "--out", "--rules")
def repair_labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label stored clicks by the current rules."""
    return _create_repairs(spark, args).relabel(_load_click_rules(spark, args.rules))


@_register_command(*_TARGET_OPTIONS, "--data")
def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Freeze a copy of the warehouse in a data folder, for repairs or for analyses that later loads must not change."""
    publish(
        with_row_ids(_warehouse(spark, args).read(with_load_id=True)),
        f"{args.data}/warehouse_events",
    )


@_register_command("--csv", "--data", "--time-zone", "--headers")
def import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a CSV of enriched events in a data folder, as the next version of the table that the analyses read."""
    import_csv_table(
        spark, args.csv, f"{args.data}/warehouse_events", args.time_zone, args.headers
    )


@_register_command("--data", "--out")
def export_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the cleaned events as CSV, in timeline order."""
    studies.export_clean_events(_read_events(spark, args), args.out)


@_register_command("--data", "--out", "--seed")
def transition_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the study of page-transition buttons to a report folder."""
    return studies.transition_button_study(
        _read_events(spark, args), args.out, args.seed
    )


@_register_command("--data", "--out", "--length", "--label")
def scrolling_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the ranking of elements by mean engagement."""
    ranking = studies.scrolling_time_study(
        _read_events(spark, args), args.length, args.label
    )
    return publish(ranking, args.out).orderBy("cohort", "label_rank")


@_register_command("--data", "--out")
def failure_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a model of order failure, its scores and its quality to a new report folder."""
    return studies.failure_prediction_study(_read_events(spark, args), args.out)


@_register_command("--data", "--out")
def refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the table behind the dashboard."""
    return studies.refresh_dashboard(_read_events(spark, args), args.out).filter(
        "grain = 'all'"
    )


@_register_command("query", "--data", "--out", "--format", "--site")
def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query and store its result as the next version of a table."""
    query = QUERIES[args.query]
    # Queries over stored events need no site config because names were already normalized at load time.
    result = query(
        spark,
        args.data,
        **(
            {"site": args.site} if "site" in inspect.signature(query).parameters else {}
        ),
    )
    if args.format is None:
        return publish(result, args.out)
    result.write.save(args.out, args.format, mode="append", header=True, escape='"')
    return None


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its report."""
    parser = argparse.ArgumentParser(prog="dinertrail")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    report = args.command(SparkSession.getActiveSession() or build_session(), args)
    if report is not None:
        report.show(50, truncate=60)
