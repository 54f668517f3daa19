"""Tail probabilities of the drift tests.

The Kolmogorov distribution is a column expression (a truncated alternating
series).  The chi-square tail needs the regularised incomplete gamma
function, which Spark SQL lacks; it runs as an Arrow-batched pandas UDF on
the per-field result rows only (one row per tested field), never on input
rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample KS p-value, capped to [0, 1].

    lambda = (sqrt(e) + 0.12 + 0.11 / sqrt(e)) * D with e = n m / (n + m), and
    p = 2 sum_{j>=1} (-1)^(j-1) exp(-2 j^2 lambda^2).  Below lambda = 0.1 the
    series has not converged after ``terms`` terms, and its value is 1 to
    double precision, so 1 is returned there.
    """
    e = n.cast("double") * m.cast("double") / (n + m).cast("double")
    lam = (F.sqrt(e) + F.lit(0.12) + F.lit(0.11) / F.sqrt(e)) * d
    series = sum(
        (F.lit(2.0 * (1 if j % 2 == 1 else -1)) * F.exp(F.lit(-2.0 * j * j) * lam * lam) for j in range(1, terms + 1)),
        F.lit(0.0),
    )
    return F.when(lam < F.lit(0.1), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), series)))


def kolmogorov_p_value(d: float | None, n: int, m: int, terms: int = 100) -> float | None:
    """Asymptotic two-sample KS p-value for statistic ``d`` and sample sizes n, m (capped to [0, 1])."""
    if d is None or not n or not m:
        return None
    e = n * m / (n + m)
    lam = (math.sqrt(e) + 0.12 + 0.11 / math.sqrt(e)) * d
    if lam < 0.1:
        return 1.0
    total = sum(2.0 * (-1) ** (j - 1) * math.exp(-2.0 * j * j * lam * lam) for j in range(1, terms + 1))
    return min(1.0, max(0.0, total))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) (series below a + 1, continued fraction above)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(1000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_survival(statistic: float, dof: float) -> float:
    """P(X >= statistic) for a chi-square variable with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or dof <= 0 or statistic != statistic:
        return float("nan")
    return _gamma_q(dof / 2.0, statistic / 2.0)


@pandas_udf(DoubleType())
def chi2_p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Column form of ``chi2_survival`` for small result tables."""
    out = [
        None if (s is None or d is None or (isinstance(s, float) and np.isnan(s)) or (isinstance(d, float) and np.isnan(d)))
        else chi2_survival(float(s), float(d))
        for s, d in zip(statistic, dof)
    ]
    return pd.Series(out, dtype="float64")
