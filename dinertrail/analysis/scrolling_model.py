"""Logistic regression of order failure on menu scrolling time, fitted on cleaned events."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    when,
    zeroifnull,
)

from dinertrail.analysis.engagement import filter_known_outcomes
from dinertrail.analysis.outcomes import aggregate_by_order
from dinertrail.config import FAILED, SCROLLING_LABEL
from dinertrail.functions.aggregates import sum_engagement_seconds
from dinertrail.functions.clicks import is_click
from dinertrail.operators.reshape import constant_table
from dinertrail.storage.scratch import materialize

_MAX_ITERATIONS = 40
_TOLERANCE = 1e-8
_MAX_CONDITION_NUMBER = 1e12


class LogisticFit(NamedTuple):
    """Fitted coefficients and their standard errors, with the intercept first."""

    coefficients: list[float]
    standard_errors: list[float]


def fit_logistic(
    training_data: DataFrame, feature_cols: Sequence[str]
) -> LogisticFit | None:
    """Fit an unregularized logistic regression by Newton's method. Return None if no unique finite solution exists.

    Each iteration runs one aggregation to compute the gradient and the Fisher information matrix. Collinear features
    make that matrix singular, and separable classes prevent convergence.

    Args:
        training_data: A materialized DataFrame with ``feature_cols``, a boolean ``outcome`` and a row ``weight``.
    """
    terms = [lit(1.0), *map(col, feature_cols)]
    sign = when(col("outcome"), 1.0).otherwise(-1.0)
    # Compute both probabilities from the margin so the smaller one keeps its precision when the other is close to 1.
    p_incorrect, p_correct = (
        1 / (1 + exp(direction * col("margin"))) for direction in (1, -1)
    )
    gradient = array(
        *[F.sum(col("weight") * sign * p_incorrect * term) for term in terms]
    )
    curvature = col("weight") * p_incorrect * p_correct
    information = array(
        *[F.sum(curvature * a * b) for a, b in itertools.product(terms, repeat=2)]
    )

    coefficients = np.zeros(len(terms))
    for _ in range(_MAX_ITERATIONS):
        margin = sign * sum(
            term * float(coefficient) for term, coefficient in zip(terms, coefficients)
        )
        sums = (
            training_data.withColumn("margin", margin)
            .agg(gradient, information)
            .first()
        )
        info_matrix = np.array(sums[1], dtype=float).reshape(len(terms), -1)
        scale = np.sqrt(np.diag(info_matrix))
        if (
            not (scale > 0).all()
            or np.linalg.cond(info_matrix / np.outer(scale, scale))
            > _MAX_CONDITION_NUMBER
        ):
            return None
        covariance = np.linalg.inv(info_matrix)
        step = covariance @ np.array(sums[0])
        coefficients += step
        if (np.abs(step) <= _TOLERANCE * np.maximum(1, np.abs(coefficients))).all():
            return LogisticFit(
                coefficients.tolist(), np.sqrt(np.diag(covariance)).tolist()
            )
    return None


def scrolling_failure_model(
    cleaned_events: DataFrame, scrolling_label: str = SCROLLING_LABEL
) -> DataFrame:
    """Model the log odds of failure from ``scroll`` = ln(1 + scrolling seconds) and ``activity`` = ln(1 + clicks)."""
    features = {
        "scroll": log1p(
            sum_engagement_seconds(col("css_path_labeled") == scrolling_label)
        ),
        "activity": log1p(count_if(is_click())),
    }
    training_data = materialize(
        filter_known_outcomes(aggregate_by_order(cleaned_events, **features))
        .groupBy(*features, (col("session_status") == FAILED).alias("outcome"))
        .agg(count("*").alias("weight"))
    )
    fit = fit_logistic(training_data, list(features))
    estimates = zip(*fit) if fit else itertools.repeat((None, None))
    rows = [
        (term, *estimate) for term, estimate in zip(("intercept", *features), estimates)
    ]
    coefficients = constant_table(
        cleaned_events.sparkSession,
        rows,
        "term string, coefficient double, std_error double",
    )
    return coefficients.withColumn(
        "orders", training_data.agg(zeroifnull(F.sum("weight"))).scalar()
    )
