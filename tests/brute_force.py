"""Brute-force reference implementations, over lists of dicts, of computations that SQL cannot express."""

from __future__ import annotations

import collections
import csv
import io
import itertools
import json
import math
import re
import statistics

import numpy as np

from dinertrail.config import EXTRACT_HEADERS
from dinertrail.schemas import EVENT


def group_by(rows, key) -> dict:
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def split_cohorts(rows, value_fn) -> tuple[list, list]:
    return tuple(
        [value_fn(row) for row in rows if row["session_status"] == status]
        for status in ("Failed", "Success")
    )


def two_tailed_p_value(t_stat: float, dof: int) -> float:
    """Numerically integrate both tails of Student's t density, substituting t = sqrt(dof) * tan(angle)."""
    angles = np.linspace(math.atan(abs(t_stat) / math.sqrt(dof)), math.pi / 2, 40_001)
    integrand = np.cos(angles) ** (dof - 1)
    area = (
        (
            integrand[0]
            + integrand[-1]
            + 4 * integrand[1:-1:2].sum()
            + 2 * integrand[2:-1:2].sum()
        )
        * (angles[1] - angles[0])
        / 3
    )
    return float(
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


def student_t_test(a: list, b: list) -> tuple[float, float] | None:
    if min(len(a), len(b)) < 2:
        return None
    dof = len(a) + len(b) - 2
    pooled_variance = (
        (len(a) - 1) * statistics.variance(a) + (len(b) - 1) * statistics.variance(b)
    ) / dof
    if not pooled_variance:
        return None
    t_stat = (statistics.fmean(a) - statistics.fmean(b)) / math.sqrt(
        pooled_variance * (1 / len(a) + 1 / len(b))
    )
    return t_stat, two_tailed_p_value(t_stat, dof)


def association(measure: str, pairs: list[tuple]) -> float | None:
    def entropy(values):
        return -math.fsum(
            n / len(pairs) * math.log(n / len(pairs))
            for n in collections.Counter(values).values()
        )

    left = [a for a, _ in pairs]
    right = [b for _, b in pairs]
    if measure == "pearson":
        strength = (
            statistics.correlation(left, right)
            if min(len(set(left)), len(set(right))) > 1
            else None
        )
    elif measure == "uncertainty":
        strength = (
            (entropy(left) + entropy(right) - entropy(pairs)) / entropy(left)
            if len(set(left)) > 1
            else None
        )
    elif len(set(right)) > 1:
        mean = statistics.fmean(right)
        groups = group_by(pairs, lambda pair: pair[0]).values()
        ss_between = sum(
            len(group) * (statistics.fmean(b for _, b in group) - mean) ** 2
            for group in groups
        )
        strength = math.sqrt(ss_between / sum((b - mean) ** 2 for b in right))
    else:
        strength = None
    return 0.0 if strength is not None and abs(strength) <= 1e-7 else strength


def components(edges) -> list[set]:
    neighbours = collections.defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    connected_components = []
    while neighbours:
        members, frontier = set(), {next(iter(neighbours))}
        while frontier:
            members |= frontier
            frontier = (
                set().union(*[neighbours.pop(vertex) for vertex in frontier]) - members
            )
        connected_components.append(members)
    return connected_components


def win_probabilities(transition_counts: collections.Counter) -> dict[str, float]:
    """Return each state's win probability from (state, next state) counts, where True is a win and False a loss."""
    states = [True, False, *sorted({source for source, _ in transition_counts})]
    transition_matrix = np.zeros((len(states), len(states)))
    transition_matrix[0, 0] = transition_matrix[1, 1] = 1
    for (source, target), count in transition_counts.items():
        transition_matrix[states.index(source), states.index(target)] = count
    for _ in range(40):
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        transition_matrix = transition_matrix @ transition_matrix
    return dict(zip(states[2:], transition_matrix[2:, 0].tolist()))


def area_under_roc(scores: list[float], outcomes: list[bool]) -> float:
    positive = np.array([score for score, outcome in zip(scores, outcomes) if outcome])[
        :, None
    ]
    negative = np.array(
        [score for score, outcome in zip(scores, outcomes) if not outcome]
    )
    return float(((positive > negative) + 0.5 * (positive == negative)).mean())


def _try_parse_json(content: str):
    try:
        return json.loads(content)
    except ValueError:
        return None


def parse_export_events(path: str, content: str) -> list[dict] | None:
    """Parse an export into raw events, or return None if it is malformed."""
    match _try_parse_json(content):
        case {"columns": list(columns), "data": list(rows)} if all(
            isinstance(row, list) for row in rows
        ):
            events = [
                {name: dict(zip(columns, row)).get(name) for name in EVENT.names}
                for row in rows
            ]
        case _:
            return None
    for position, event in enumerate(events):
        timestamp = str(event["event_timestamp"])
        is_valid = (
            re.fullmatch("-?[0-9]+", timestamp)
            and -62_135_596_800e6 <= int(timestamp) < 253_402_300_800e6
        )
        event.update(
            source_file=path,
            event_seq=position,
            event_timestamp=int(timestamp) if is_valid else None,
        )
    return events


def parse_extract_rows(path: str, content: str) -> list[dict]:
    """Parse a CSV or JSON order extract into typed rows."""
    document = _try_parse_json(content)
    if path.endswith(".csv"):
        header, *lines = [
            line for line in csv.reader(io.StringIO(content, newline="")) if line
        ] or [[]]
        rows = [
            {
                k: v
                for k, v in zip(header, line)
                if v not in ("", "NA", "N/A", "NULL", "NaN")
            }
            for line in lines
        ]
    elif isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    ):
        rows = document
    elif isinstance(document, dict) and all(
        isinstance(cells, dict) for cells in document.values()
    ):
        row_labels = set(itertools.chain.from_iterable(document.values()))
        rows = [
            {name: cells.get(label) for name, cells in document.items()}
            for label in row_labels
        ]
    else:
        rows = []

    def cast_value(name, value):
        text = None if value is None else str(value)
        if text is None or name not in ("order_id", "store_id", "customer_count"):
            return text
        text = text[:-2] if re.fullmatch(r"[0-9]+\.0", text) else text
        return (
            text
            if name == "store_id"
            else int(text) if re.fullmatch("-?[0-9]+", text) else None
        )

    return [
        {
            "object_path": path,
            **{
                name: cast_value(name, row.get(header))
                for name, header in EXTRACT_HEADERS.items()
            },
        }
        for row in rows
    ]
