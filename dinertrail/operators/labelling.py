"""Label clicks using a priority-ordered rule table, and measure rule coverage."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Sequence
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_like,
    startswith,
    substring_index,
    when,
)

from dinertrail.config import DEFAULT_SITE, VISITOR_ID_COLUMN, Site
from dinertrail.functions.clicks import SELECTOR_PART_COLUMNS, build_css_path, is_click
from dinertrail.operators.flatten import (
    classify_pages,
    get_declared_params,
    flatten_params,
)
from dinertrail.operators.reshape import with_columns_evaluated_once
from dinertrail.schemas import CLICK_RULES, require_columns

# Rules are maintained manually and embedded in the query plan, so a larger table is treated as an error.
MAX_RULES = 5_000

# Rules are evaluated in batches to keep each generated method small enough for the JVM to optimise.
_RULES_PER_STEP = 30

_MATCH_FUNCTIONS = {"starts": startswith, "contains": contains, "regex": regexp_like}
_SCOPE_COLUMNS = {"path": "css_path", "tail": "_tail", "id": "_element_id"}


class ClickRule(NamedTuple):
    """A rule that assigns ``click_label`` to clicks matching both a page condition and an element condition.

    Each condition uses ``starts``, ``contains`` or ``regex``. The page condition applies to the full CSS path. The
    element scope is ``path`` (the full path), ``tail`` (after the last ``>``) or ``id`` (after the last ``div#``).
    If several rules match, the lowest ``rule_id`` takes precedence.
    """

    rule_id: int
    page_test: str
    page_text: str
    element_scope: str
    element_test: str
    element_text: str
    click_label: str


def read_rules(rules_df: DataFrame, max_rules: int = MAX_RULES) -> list[ClickRule]:
    """Collect a rule table to the driver. Raises ``ValueError`` if it has more than ``max_rules`` rows."""
    require_columns(rules_df, CLICK_RULES.names, "the click rule table")
    rows = rules_df.select(*ClickRule._fields).limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise ValueError(f"the click rule table has more than {max_rules} rows")
    return [ClickRule(*row) for row in rows]


def load_default_rules() -> list[ClickRule]:
    """Load the default rules from the bundled ``click_rules.csv``."""
    lines = (
        resources.files("dinertrail")
        .joinpath("click_rules.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = csv.DictReader(line for line in lines if not line.startswith("#"))
    return [ClickRule(**{**row, "rule_id": int(row["rule_id"])}) for row in rows]


def _with_scopes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_tail": substring_index("css_path", ">", -1),
            "_element_id": substring_index("css_path", "div#", -1),
        }
    )


def _matches(rule: ClickRule) -> Column:
    if (
        rule.page_test not in _MATCH_FUNCTIONS
        or rule.element_test not in _MATCH_FUNCTIONS
        or rule.element_scope not in _SCOPE_COLUMNS
    ):
        return lit(False)
    page_matches = _MATCH_FUNCTIONS[rule.page_test]("css_path", lit(rule.page_text))
    return page_matches & _MATCH_FUNCTIONS[rule.element_test](
        _SCOPE_COLUMNS[rule.element_scope], lit(rule.element_text)
    )


def _rule_array(rules: Sequence[ClickRule]) -> Column:
    entries = [
        {"rule_id": rule.rule_id, "click_label": rule.click_label} for rule in rules
    ]
    return from_json(
        lit(json.dumps(entries)), "array<struct<rule_id: bigint, click_label: string>>"
    )


def label_clicks(events: DataFrame, rules: Iterable[ClickRule]) -> DataFrame:
    """Set ``rule_id`` and ``css_path_labeled`` from the highest-priority rule that matches ``css_path``.

    Unmatched clicks fall back to their CSS path as the label. Non-click events get a null label.
    """
    sorted_rules = sorted(rules)
    matched_df = _with_scopes(events).withColumn("_winner", lit(None).cast("int"))
    for start in range(0, len(sorted_rules), _RULES_PER_STEP):
        match_index = when(~is_click() | isnotnull("_winner"), col("_winner"))
        for index, rule in enumerate(
            sorted_rules[start : start + _RULES_PER_STEP], start
        ):
            match_index = match_index.when(_matches(rule), index)
        matched_df = (
            with_columns_evaluated_once(matched_df, {"_next": match_index})
            .drop("_winner")
            .withColumnRenamed("_next", "_winner")
        )
    rule = get(_rule_array(sorted_rules), "_winner")
    label = when(is_click(), coalesce(rule["click_label"], "css_path"))
    labelled_df = matched_df.withColumns(
        {"rule_id": rule["rule_id"], "css_path_labeled": label}
    )
    return labelled_df.drop("_winner", "_tail", "_element_id")


def extract_clicks(raw: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return click events with their ``css_path``, without filtering by host or device."""
    flat_df = flatten_params(
        raw.filter(is_click()),
        get_declared_params("page_location", *SELECTOR_PART_COLUMNS),
        site,
    )
    clicks_df = classify_pages(flat_df, site).withColumn("css_path", build_css_path())
    return clicks_df.select(
        "event_seq", "datetime", "event_name", VISITOR_ID_COLUMN, "css_path"
    )


def compute_rule_coverage(clicks: DataFrame, rules: Iterable[ClickRule]) -> DataFrame:
    """Count the clicks each rule matches and labels, and classify the rule as live, shadowed or unused."""
    sorted_rules = sorted(rules)
    # Every rule is evaluated against every path, so deduplicate the paths first.
    paths_df = _with_scopes(clicks.groupBy("css_path").agg(count("*").alias("clicks")))
    matching_rule_ids = array(
        *[when(_matches(rule), rule.rule_id) for rule in sorted_rules]
    ).cast("array<bigint>")
    counts_df = (
        paths_df.select(
            "clicks",
            posexplode(array_compact(matching_rule_ids)).alias("place", "rule_id"),
        )
        .groupBy("rule_id")
        .agg(
            F.sum("clicks").alias("matches"),
            F.sum(when(col("place") == 0, col("clicks"))).alias("wins"),
        )
    )
    status = (
        when(col("wins") > 0, "live")
        .when(col("matches") > 0, "shadowed")
        .otherwise("unused")
    )
    rules_df = clicks.sparkSession.range(1, numPartitions=1).select(
        inline(_rule_array(sorted_rules))
    )
    return (
        rules_df.join(counts_df, "rule_id", "left")
        .fillna(0, ["matches", "wins"])
        .withColumn("verdict", status)
    )


def find_unlabelled_paths(
    raw: DataFrame, rules: Iterable[ClickRule], site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return unmatched CSS paths with their click count, visitor count, first-seen time and share of all clicks."""
    total_clicks = raw.filter(is_click()).agg(count("*")).scalar()
    return (
        label_clicks(extract_clicks(raw, site), rules)
        .filter(isnull("rule_id") & isnotnull("css_path"))
        .groupBy("css_path")
        .agg(
            count("*").alias("click_count"),
            count_distinct(VISITOR_ID_COLUMN).alias("visitors"),
            F.min("datetime").alias("first_seen"),
        )
        .withColumn("share", col("click_count") / total_clicks)
    )
