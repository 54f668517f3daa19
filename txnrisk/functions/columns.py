"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark SQL built-ins, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical feature order of the scoring models: time, v1..v28, amount.
V_COLUMNS = [f"v{i}" for i in range(1, 29)]
MODEL_FEATURES = ["time"] + V_COLUMNS + ["amount"]

# Start of the transaction span; ``elapsed_seconds`` counts from here (UTC).
SPAN_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# Default evaluation instant: the end of the span.
DEFAULT_AS_OF = "2026-05-01T00:00:00Z"

# Risk ladder of the scoring service: lower bound of each level, highest first.
RISK_LEVELS = [(0.9, "CRITICAL"), (0.7, "HIGH"), (0.5, "MEDIUM"), (0.3, "LOW")]
RISK_FLOOR = "MINIMAL"

# Ensemble weights of the four members, in member order.
ENSEMBLE_WEIGHTS = {"boosted": 0.50, "forest": 0.30, "mlp": 0.15, "isolation": 0.05}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """NaN becomes null, so ``None`` and NaN are both 'missing'."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, is_double: bool) -> Column:
    c = col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def safe_ratio(num: Column, den: Column, default: float = 0.0) -> Column:
    """num / den with a zero or null denominator giving ``default``."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(default))


def hash_uniform(salt: str, key: str | Column) -> Column:
    """Repeatable uniform in [0, 1): first 8 hex digits of md5(salt:key) / 2^32.

    Unlike ``rand()`` the value depends only on the key, never on the
    partitioning, so splits and samples are identical on any cluster size.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def risk_level(score: str | Column) -> Column:
    """CRITICAL >= 0.9, HIGH >= 0.7, MEDIUM >= 0.5, LOW >= 0.3, else MINIMAL."""
    s = col(score)
    expr = None
    for bound, name in RISK_LEVELS:
        cond = s >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(RISK_FLOOR))


def parse_as_of(as_of: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text (``Z`` allowed) or a datetime."""
    if isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime.fromisoformat(str(as_of).replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime, independent of the session zone."""
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def elapsed_at(value: dt.datetime) -> float:
    """Seconds from the span start to ``value``; windows filter on this number."""
    return (value - SPAN_START).total_seconds()


def event_time_from_elapsed(c: str | Column = "elapsed_seconds") -> Column:
    """Transaction time = span start + elapsed seconds, as a TIMESTAMP."""
    start_us = int(SPAN_START.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(start_us) + F.round(col(c) * F.lit(1_000_000.0)).cast("long"))


def parse_iso_utc(text: str | Column) -> Column:
    """ISO 8601 text to a UTC timestamp; anything else gives null.

    Accepted: ``YYYY-MM-DD``, then ``T`` or a space, then ``HH:MM:SS`` with an
    optional fraction, then ``Z``, ``+00:00`` or nothing -- all meaning UTC.
    """
    t = col(text)
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|\+00:00)?$"
    date_part = F.regexp_extract(t, pattern, 1)
    time_part = F.regexp_extract(t, pattern, 2)
    normalised = F.concat(date_part, F.lit(" "), time_part)
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"))
    return F.when(t.rlike(pattern), parsed)


def ensemble_score(boosted: Column, forest: Column, mlp: Column, isolation: Column) -> Column:
    w = ENSEMBLE_WEIGHTS
    return (
        F.lit(w["boosted"]) * F.coalesce(boosted, F.lit(0.0))
        + F.lit(w["forest"]) * F.coalesce(forest, F.lit(0.0))
        + F.lit(w["mlp"]) * F.coalesce(mlp, F.lit(0.0))
        + F.lit(w["isolation"]) * F.coalesce(isolation, F.lit(0.0))
    )


def agreement_confidence(*members: Column) -> Column:
    """1 - min(2 * population variance of the member scores, 0.5)."""
    vals = [F.coalesce(m, F.lit(0.0)) for m in members]
    n = float(len(vals))
    mean = sum(vals, F.lit(0.0)) / F.lit(n)
    var = sum(((v - mean) * (v - mean) for v in vals), F.lit(0.0)) / F.lit(n)
    return F.lit(1.0) - F.least(F.lit(2.0) * var, F.lit(0.5))
