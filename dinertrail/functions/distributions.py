"""Tail probabilities, computed inside the JVM by the Commons Math library that ships with Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import java_method, lit, sqrt, when

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"

# Above this many degrees of freedom, the beta function's argument is too close to 1 for double precision.
_NORMAL_APPROX_DOF = 1e7


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return java_method(
        lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"), lit(method), *double_args
    ).cast("double")


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def binomial_upper_tail(
    successes: Column, trials: Column, success_prob: Column
) -> Column:
    """Return ``P(X >= successes)`` for ``X ~ Binomial(trials, success_prob)``."""
    return when(successes == 0, 1.0).otherwise(
        _call_special_function(
            "Beta", "regularizedBeta", success_prob, successes, trials - successes + 1
        )
    )


def student_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution with ``dof`` degrees of freedom."""
    exact_p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, lit(0.5)
    )
    # Normal approximation from Abramowitz and Stegun, Handbook of Mathematical Functions, formula 26.7.8.
    z = t * (1 - 0.25 / dof) / sqrt(1 + 0.5 * t * t / dof)
    return (
        when(t.isNull(), None)
        .when(dof > _NORMAL_APPROX_DOF, normal_two_sided_p_value(z))
        .otherwise(exact_p_value)
    )
