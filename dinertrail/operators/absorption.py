"""Absorption probabilities for a Markov chain with a few high-degree states and a long tail of low-degree ones.

Low-degree states are eliminated exactly, in batches: each transition into one is replaced by its outgoing transitions
(Grassmann, Taksar and Heyman, Operations Research 33, 1985). The remaining states form a small linear system, whose
solution is back-substituted. If too many remain for a dense solve, a distributed Krylov method is used instead. There
is no limit on the length of a random walk.

Transition tables have the columns ``source``, ``target`` (null on absorption), ``weight`` and ``wins``, the part of
the weight that is absorbed as a success. Absorption must be reachable from every state.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from dinertrail.operators.skew import look_up, salted_join, summarise
from dinertrail.storage.scratch import materialize

# A system with this many states is a 32 MB matrix, which one task solves in under a second.
DENSE_STATES = 2_000

# Eliminating a state creates in-degree x out-degree transitions. States above this limit are left to the solver.
MAX_NEW_MOVES = 256

_MIN_PROGRESS = 0.02
_TOLERANCE = 1e-13

# The Krylov method restarts from its current solution after storing this many search directions per state.
_MAX_DIRECTIONS = 100


def win_probabilities(
    transitions: DataFrame, dense_states: int = DENSE_STATES
) -> DataFrame:
    """Compute the ``probability`` that a weighted random walk from each ``source`` is absorbed as a success."""
    transitions = materialize(_merge_parallel_transitions(transitions))
    n_states = transitions.select("source").distinct().count()
    eliminated: list[DataFrame] = []
    while n_states > dense_states:
        outgoing = materialize(
            _normalize_weights(
                _join_state_attributes(
                    transitions,
                    "source",
                    _select_independent_states(transitions, len(eliminated)),
                    "inner",
                )
            )
        )
        n_removed = outgoing.select("source").distinct().count()
        if n_removed < _MIN_PROGRESS * n_states and n_states - n_removed > dense_states:
            break
        eliminated.append(outgoing)
        transitions = materialize(
            _merge_parallel_transitions(_eliminate_states(transitions, outgoing))
        )
        n_states -= n_removed

    if n_states <= dense_states:
        solved = transitions.coalesce(1).mapInArrow(
            _solve_dense, "source string, probability double"
        )
    else:
        solved = _solve_by_iteration(transitions)
    for outgoing in reversed(eliminated):
        solved = materialize(solved)
        solved = solved.unionByName(_one_step(outgoing, solved))
    return solved


def _join_state_attributes(
    transitions: DataFrame, end: str, attributes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-state ``attributes`` to one endpoint of the transitions. High-degree states skew the join key."""
    return look_up(
        transitions,
        attributes.withColumnRenamed("source", end),
        [end],
        ["source", "target"],
        how,
    )


def _merge_parallel_transitions(transitions: DataFrame) -> DataFrame:
    """Sum parallel transitions and drop self-loops, which delay absorption without changing its outcome."""
    return (
        transitions.filter("NOT source <=> target")
        .groupBy("source", "target")
        .agg(*[F.sum(name).cast("double").alias(name) for name in ("weight", "wins")])
    )


def _normalize_weights(transitions: DataFrame) -> DataFrame:
    totals = summarise(transitions, ["source"], total=F.sum("weight"))
    normalized_cols = [
        (col(name) / col("total")).alias(name) for name in ("weight", "wins")
    ]
    return salted_join(transitions, totals, ["source"], ["target"]).select(
        "source", "target", *normalized_cols
    )


def _select_independent_states(transitions: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree states, each cheaper to eliminate than its low-degree neighbours."""
    out_degree, in_degree = (count_if(col("side") == side) for side in (0, 1))
    cost = out_degree * greatest(in_degree, lit(1))
    candidates = materialize(
        transitions.select(
            posexplode(array("source", "target")).alias("side", "source")
        )
        .filter(isnotnull("source"))
        .groupBy("source")
        .agg(cost.alias("cost"))
        .filter(col("cost") <= MAX_NEW_MOVES)
        .select(
            "source",
            struct("cost", xxhash64(lit(seed), "source").alias("hash"), "source").alias(
                "turn"
            ),
        )
    )
    outgoing = _join_state_attributes(transitions, "source", candidates, "inner")
    conflicts = _join_state_attributes(
        outgoing, "target", candidates.toDF("source", "other_turn"), "inner"
    )
    deferred = conflicts.select(
        greatest("turn", "other_turn")["source"].alias("source")
    ).distinct()
    return candidates.select("source").join(deferred, "source", "left_anti")


def _eliminate_states(transitions: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Drop the eliminated states and reroute their incoming transitions along their ``outgoing`` transitions."""
    successors = outgoing.groupBy("source").agg(
        collect_list(struct("target", "weight", "wins")).alias("onward")
    )
    remaining = _join_state_attributes(
        transitions, "source", successors.select("source"), "left_anti"
    )
    is_direct = isnull("next")
    return (
        _join_state_attributes(remaining, "target", successors)
        .withColumn("next", explode_outer("onward"))
        .select(
            "source",
            when(is_direct, col("target"))
            .otherwise(col("next.target"))
            .alias("target"),
            *[
                when(is_direct, col(name))
                .otherwise(col("weight") * col(f"next.{name}"))
                .alias(name)
                for name in ("weight", "wins")
            ],
        )
    )


def _one_step(shares: DataFrame, known: DataFrame) -> DataFrame:
    """Average the ``known`` probabilities over each state's transitions by weight. Absorbing ones add ``wins``."""
    contribution = when(isnull("target"), col("wins")).otherwise(
        col("weight") * col("probability")
    )
    return (
        _join_state_attributes(shares, "target", known)
        .groupBy("source")
        .agg(F.sum(contribution).alias("probability"))
    )


def _solve_by_iteration(transitions: DataFrame) -> DataFrame:
    """Solve ``(I - P) x = wins`` by generalised conjugate residuals (Eisenstat, Elman and Schultz, 1983).

    Like fixed-point iteration, each iteration applies the transition matrix once. It then minimises the residual over
    all stored search directions, so a cycle that a walk takes thousands of steps to leave costs only a few iterations.
    Inner products are weighted by each state's traffic, which ensures that every iteration makes progress.
    """
    normalized = materialize(
        _normalize_weights(transitions).filter(isnotnull("target"))
    )
    traffic = col("traffic")
    residual = col("residual")
    image = col("image")
    states = transitions.groupBy("source").agg(
        F.sum("weight").alias("traffic"),
        (F.sum("wins") / F.sum("weight")).alias("residual"),
        lit(0.0).alias("x"),
    )
    for n_directions in itertools.cycle(range(_MAX_DIRECTIONS)):
        if not n_directions:
            states = states.withColumns(
                dict.fromkeys(["directions", "images"], array().cast("array<double>"))
            )
        propagated = _one_step(
            normalized, states.select("source", residual.alias("probability"))
        )
        with_image = states.join(propagated, "source", "left").withColumn(
            "image", residual - zeroifnull("probability")
        )
        states = materialize(with_image.drop("probability"))
        inner_products = [
            F.sum(traffic * image * col("images")[i]) for i in range(n_directions)
        ]
        max_residual, *coeffs = states.agg(
            F.max(F.abs(residual)), *inner_products
        ).first()
        if max_residual < _TOLERANCE:
            break
        states = states.withColumns(
            {
                "direction": residual - _weighted_sum("directions", coeffs),
                "image": image - _weighted_sum("images", coeffs),
            }
        )
        norm, residual_dot = states.agg(
            sqrt(F.sum(traffic * image * image)), F.sum(traffic * image * residual)
        ).first()
        states = states.select(
            "source",
            traffic,
            (col("x") + residual_dot / norm**2 * col("direction")).alias("x"),
            (residual - residual_dot / norm**2 * image).alias("residual"),
            array_append("directions", col("direction") / norm).alias("directions"),
            array_append("images", image / norm).alias("images"),
        )
    return states.select(
        "source", greatest(lit(0.0), least("x", lit(1.0))).alias("probability")
    )


def _weighted_sum(array_col: str, weights: Sequence[float]) -> Column:
    products = zip_with(
        array_col,
        lit(list(weights)).cast("array<double>"),
        lambda value, weight: value * weight,
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _solve_dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_batches = list(batches)
    if not all_batches:
        return
    transitions = pa.Table.from_batches(all_batches)
    states = pc.unique(transitions["source"])
    n_states = len(states)
    source_idx = pc.index_in(transitions["source"], states).to_numpy()
    target_idx = (
        pc.index_in(transitions["target"], states).fill_null(n_states).to_numpy()
    )
    weights = np.zeros((n_states, n_states + 1))
    weights[source_idx, target_idx] = transitions["weight"].to_numpy()
    wins = np.bincount(source_idx, transitions["wins"].to_numpy(), n_states)
    solution = np.linalg.solve(
        np.diag(weights.sum(axis=1)) - weights[:, :n_states], wins
    )
    yield pa.record_batch({"source": states, "probability": solution.clip(0, 1)})
