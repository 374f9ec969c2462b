"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to denominators so that a zero baseline or deviation never divides by zero.
EPS = 1e-9

# Ordered alert severities, lowest first.
SEVERITY_ORDER = ["none", "low", "medium", "high", "critical"]

# Label severities of planted incidents, lowest first.
LABEL_SEVERITY_ORDER = ["medium", "high", "critical"]

# Largest magnitude below which ``x + 0.5`` is exact in double precision.
_EXACT_LIMIT = float(2**52)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, places: int) -> Column:
    """Round to ``places`` decimals, halves upward: ``floor(x * 10^k + 0.5) / 10^k``.

    Spark's ``round`` and Python's ``round`` disagree on values such as 2.675;
    this form gives the same digits in every engine that evaluates it.
    """
    scale = 10.0**places
    scaled = col_(c).cast("double") * F.lit(scale)
    return F.when(
        F.abs(scaled) < F.lit(_EXACT_LIMIT),
        F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale),
    ).otherwise(scaled / F.lit(scale))


def clip01(c: str | Column) -> Column:
    """Clip to [0, 1], keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))
    )


def severity_rank(c: str | Column) -> Column:
    """Rank of an alert severity as written: none 0 .. critical 4; anything else is 0."""
    c = col_(c)
    expr = F.lit(0)
    for i, name in enumerate(SEVERITY_ORDER):
        expr = F.when(c == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def label_severity_rank(c: str | Column) -> Column:
    """Rank of an incident label severity: medium 1, high 2, critical 3, else NULL."""
    c = col_(c)
    expr = F.lit(None).cast("int")
    for i, name in enumerate(LABEL_SEVERITY_ORDER, start=1):
        expr = F.when(c == F.lit(name), F.lit(i)).otherwise(expr)
    return expr


def label_severity_name(rank: str | Column) -> Column:
    rank = col_(rank)
    expr = F.lit(None).cast("string")
    for i, name in enumerate(LABEL_SEVERITY_ORDER, start=1):
        expr = F.when(rank == F.lit(i), F.lit(name)).otherwise(expr)
    return expr


def score_tier(score: str | Column) -> Column:
    """Severity tier of a blended score: critical from 0.90, high 0.75, medium 0.60, low 0.40."""
    s = col_(score)
    return (
        F.when(s >= 0.90, "critical")
        .when(s >= 0.75, "high")
        .when(s >= 0.60, "medium")
        .when(s >= 0.40, "low")
        .otherwise("none")
    )


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def dimension(c: str | Column, missing: str = "unknown") -> Column:
    """Trimmed text; NULL or empty becomes ``missing``."""
    t = strip_ws(c)
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(t)


def whole_with_commas(c: str | Column) -> Column:
    """A number rounded half up to a whole number, with comma thousands separators."""
    return F.format_number(round_half_up(c, 0), 0)


def money_with_commas(c: str | Column) -> Column:
    """A number rounded half up to two decimals, with comma thousands separators."""
    return F.format_number(round_half_up(c, 2), 2)


def signed_whole(c: str | Column) -> Column:
    """A whole number (halves upward) with its sign; zero and above get ``+``."""
    r = round_half_up(c, 0)
    return F.concat(F.when(r >= 0, F.lit("+")).otherwise(F.lit("")), r.cast("decimal(38,0)").cast("string"))


def plain_whole(c: str | Column) -> Column:
    return round_half_up(c, 0).cast("decimal(38,0)").cast("string")
