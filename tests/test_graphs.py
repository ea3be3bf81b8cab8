"""Tests for identity clusters and absorption probabilities, covering the distributed and small-graph code paths."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest

from dinertrail.analysis import queries
from dinertrail.operators import absorption
from dinertrail.operators.components import connected_components
from dinertrail.operators.reshape import constant_table
from tests import brute_force
from tests.support import assert_rows, records, run_reference_sql


@pytest.mark.parametrize("small_graph_edges", [0, 10_000])
def test_connected_components_of_long_chain_star_and_random_edges(
    spark, small_graph_edges
):
    rng = random.Random(1)
    edges = [
        *itertools.pairwise(range(300)),
        *((1000, 1001 + leaf) for leaf in range(200)),
        (5, 5),
        (1, 0),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    actual_rows = records(
        connected_components(
            constant_table(spark, edges, "a bigint, b bigint"), small_graph_edges
        )
    )
    components = [
        sorted(row["vertex"] for row in rows)
        for rows in brute_force.group_by(actual_rows, "component").values()
    ]
    assert sorted(components) == sorted(map(sorted, brute_force.components(edges)))


def test_identity_clusters(spark, data_dir):
    events_df = spark.read.parquet(f"{data_dir}/warehouse_events.parquet").dropna(
        subset="user_pseudo_id"
    )
    edges = [
        (
            ("visitor", visitor),
            ("visitor", visitor) if customer is None else ("customer", customer),
        )
        for visitor, customer in events_df.select(
            "user_pseudo_id", "customer_id"
        ).collect()
    ]
    expected = []
    for members in brute_force.components(edges):
        visitors = [name for kind, name in members if kind == "visitor"]
        expected += [
            (visitor, min(visitors), len(visitors), len(members) - len(visitors))
            for visitor in visitors
        ]
    assert_rows(queries.identity_clusters(spark, data_dir), expected)


def assert_walks_match_brute_force(spark, walks, dense_states):
    transitions = collections.Counter(
        itertools.chain.from_iterable(map(itertools.pairwise, walks))
    )
    rows = [
        (a, b if isinstance(b, str) else None, count, count * (b is True))
        for (a, b), count in transitions.items()
    ]
    transitions_df = constant_table(
        spark, rows, "source string, target string, weight bigint, wins bigint"
    )
    assert_rows(
        absorption.win_probabilities(transitions_df, dense_states),
        brute_force.win_probabilities(transitions).items(),
    )


def test_eliminating_rare_states_keeps_probabilities_exact(spark):
    rng = random.Random(2)
    states = ["hub 1", "hub 2", "hub 3"] * 40 + [
        f"rare {number}" for number in range(60)
    ]
    walks = [[*rng.choices(states, k=6), rng.random() < 0.7] for _ in range(60)]
    chain = [f"link {number}" for number in range(40)]
    assert_walks_match_brute_force(
        spark, [*walks, [*chain, *["hub 1", "loop"] * 5_000, False]], dense_states=20
    )


def test_highly_connected_chain_is_solved_iteratively(spark, monkeypatch):
    monkeypatch.setattr(absorption, "MAX_NEW_MOVES", 1)
    absorbing_transitions = [
        [state, outcome]
        for state, outcome in zip("abcab", [True, False, True, False, False])
    ] * 100
    assert_walks_match_brute_force(
        spark, [[*"abcacba", True], *absorbing_transitions], dense_states=1
    )


def test_large_highly_connected_chain_with_high_weight_cycle_converges_quickly(
    spark, monkeypatch
):
    rng, n_states = random.Random(3), 2_100
    weights = np.zeros((n_states, n_states))
    wins = np.arange(n_states) % 3
    losses = np.ones(n_states)
    for source in range(n_states):
        weights[source, rng.sample(range(n_states), 25)] = 1
    weights[0, 1] = weights[1, 0] = 50_000
    row_normalizer = np.diag(1 / (weights.sum(axis=1) + wins + losses))
    transition_matrix = row_normalizer @ weights
    expected = row_normalizer @ wins
    for _ in range(17):
        expected = expected + transition_matrix @ expected
        transition_matrix = transition_matrix @ transition_matrix

    rows = [(str(a), str(b), weights[a, b], 0.0) for a, b in zip(*weights.nonzero())]
    rows += [
        (str(state), None, wins[state] + 1.0, float(wins[state]))
        for state in range(n_states)
    ]
    transitions_df = constant_table(
        spark, rows, "source string, target string, weight double, wins double"
    )
    original_one_step = absorption._one_step
    iterations = []
    monkeypatch.setattr(
        absorption,
        "_one_step",
        lambda *args: iterations.append(1) or original_one_step(*args),
    )
    assert_rows(
        absorption.win_probabilities(transitions_df),
        zip(map(str, range(n_states)), expected.tolist()),
    )
    assert len(iterations) < 40


def test_click_success_probability(spark, data_dir):
    clicks = [
        row
        for row in run_reference_sql(data_dir, "cleaned_events")
        if row["label"] is not None and row["outcome"] in ("Success", "Failed")
    ]
    clicks.sort(
        key=lambda row: (row["datetime"] is None, row["datetime"] or 0, row["row_id"])
    )
    transitions = collections.Counter()
    for order_clicks in brute_force.group_by(clicks, "order_id").values():
        transitions.update(
            itertools.pairwise(
                [
                    *(row["label"] for row in order_clicks),
                    order_clicks[0]["outcome"] == "Success",
                ]
            )
        )
    click_counts = collections.Counter(row["label"] for row in clicks)
    expected = [
        (label, click_counts[label], probability)
        for label, probability in brute_force.win_probabilities(transitions).items()
    ]
    assert_rows(queries.click_success_probability(spark, data_dir), expected)
