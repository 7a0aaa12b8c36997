"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five quality measures, in the order used for output and for breaking ties.
MEASURES = ["class_imbalance", "class_overlap", "noise", "irrelevant_features", "outlier"]

# Display names of the measures in the profiling report, in the same order as MEASURES.
MEASURE_TITLES = {
    "class_imbalance": "Class Imbalance",
    "class_overlap": "Class Overlap",
    "noise": "Noise",
    "irrelevant_features": "Irrelevant Features",
    "outlier": "Outlier",
}

# The five classifier families and the prefix of their score columns in the merged table.
MODELS = ["DT", "RF", "SVM", "NB", "MLP"]
SCORE_PREFIX = "balanced_acc_"

# Stratum labels for levels 0, 1, 2.
LEVEL_LABELS = ["Low", "Medium", "High"]

SEED = 42


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL so that averages and comparisons skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def normalize_model(col: Column | str) -> Column:
    """Model name as written by any run: trimmed, upper case, without a ``BALANCED_ACC_`` prefix.

    Returns NULL for names that are not one of MODELS.
    """
    c = F.col(col) if isinstance(col, str) else col
    name = F.regexp_replace(F.upper(F.trim(c)), r"^BALANCED_ACC_", "")
    return F.when(name.isin(*MODELS), name)


def hash_order(*parts: Column | str, seed: int = SEED) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<part>:<part>..."``: a repeatable pseudo-random order.

    The same text hashes the same in every engine, so the order can be checked in SQL.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols]))


def level_label(level: Column | str) -> Column:
    c = F.col(level) if isinstance(level, str) else level
    return F.element_at(F.array(*[F.lit(x) for x in LEVEL_LABELS]), c + 1)


def rank_bin(smaller: Column, n: Column, k: Column | int) -> Column:
    """Equal-frequency bin of a value from ``smaller`` = the number of values strictly below it.

    ``max(0, floor((smaller*k - 1) / (n - 1)))``, 0 when n = 1. Equals cutting at right-closed,
    linearly interpolated quantile edges; ties share a bin and needs no floating point.
    """
    kk = F.lit(k) if isinstance(k, int) else k
    num = (smaller * kk - 1).cast("long")
    # Both operands are integers well below 2**53, so the double quotient floors exactly.
    return F.when(n <= 1, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.floor(num / (n - 1).cast("long"))).cast("int")
    )


def exact_cube_root_floor(n: Column) -> Column:
    """floor of the real cube root of a positive integer, exact (125 gives 5)."""
    k = F.floor(F.cbrt(n.cast("double"))).cast("long")
    k = F.when((k + 1) * (k + 1) * (k + 1) <= n, k + 1).otherwise(k)
    return F.when(k * k * k > n, k - 1).otherwise(k).cast("int")


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


def entropy_term(count: Column, total: Column) -> Column:
    """-p*log2(p) for p = count/total (0 for an empty cell)."""
    p = count.cast("double") / total
    return F.when(count > 0, -p * F.log2(p)).otherwise(F.lit(0.0))


def f_upper_tail(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom.

    Uses the regularized incomplete beta function of the JVM's commons-math3:
    ``P = I_x(d2/2, d1/2)`` with ``x = d2 / (d2 + d1*f)``.
    """
    x = d2 / (d2 + d1 * f)
    p = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (d2 / 2.0).cast("double"),
        (d1 / 2.0).cast("double"),
    )
    return F.when(f.isNotNull() & (d1 > 0) & (d2 > 0), p.cast("double"))
