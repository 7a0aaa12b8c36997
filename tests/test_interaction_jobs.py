"""Stratified interaction jobs against reference SQL and independent NumPy checks."""

from __future__ import annotations

import math

import numpy as np
import pytest


def f_tail_numeric(f: float, d1: float, d2: float) -> float:
    """P(F > f) by integrating the Beta density of x = d1 f / (d1 f + d2) with NumPy."""
    a, b = d1 / 2, d2 / 2
    lo = d1 * f / (d1 * f + d2)
    # substitution x = 1 - (1 - lo) * t**2 removes the endpoint singularity at x = 1
    t = np.linspace(0.0, 1.0, 200001)
    x = 1 - (1 - lo) * t**2
    logb = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    dens = np.exp((a - 1) * np.log(np.clip(x, 1e-300, None)) + (b - 1) * np.log(np.clip(1 - x, 1e-300, None)) - logb)
    integrand = dens * 2 * (1 - lo) * t
    return float(np.trapezoid(integrand, t))


def test_f_tail_known_values(spark):
    from pyspark.sql import functions as F

    from dqimpact.functions.columns import f_upper_tail

    df = spark.createDataFrame([(3.0, 2.0, 6.0), (7.5, 8.0, 9.0)], "f double, d1 double, d2 double")
    got = [r[0] for r in df.select(f_upper_tail(F.col("f"), F.col("d1"), F.col("d2"))).collect()]
    assert math.isclose(got[0], 0.125, rel_tol=1e-9)
    assert math.isclose(got[1], 0.00333473, rel_tol=1e-5)
