"""Valuation of coin holdings at fixed exchange rates.

Rates: 1 gold = 10 silver and 1 silver = 5.2 euro, so 1 gold = 52 euro. Values are
DOUBLE and never rounded. To keep results independent of partitioning, callers sum
the integer coin counts first and value the sums once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange rates of the ledger's coins.
SILVER_PER_GOLD = 10
EURO_PER_SILVER = 5.2


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cols(g, s, e):
    return _as_column(g).cast("double"), _as_column(s).cast("double"), _as_column(e).cast("double")


def value_in_gold(g: Column | str = "gold", s: Column | str = "silver", e: Column | str = "euro") -> Column:
    """g + s/10 + e/52."""
    g, s, e = _cols(g, s, e)
    return g + s / F.lit(float(SILVER_PER_GOLD)) + e / F.lit(SILVER_PER_GOLD * EURO_PER_SILVER)


def value_in_silver(g: Column | str = "gold", s: Column | str = "silver", e: Column | str = "euro") -> Column:
    """10g + s + e/5.2."""
    g, s, e = _cols(g, s, e)
    return g * F.lit(float(SILVER_PER_GOLD)) + s + e / F.lit(EURO_PER_SILVER)


def value_in_euro(g: Column | str = "gold", s: Column | str = "silver", e: Column | str = "euro") -> Column:
    """52g + 5.2s + e."""
    g, s, e = _cols(g, s, e)
    return g * F.lit(SILVER_PER_GOLD * EURO_PER_SILVER) + s * F.lit(EURO_PER_SILVER) + e


def value_in(unit: str, g: Column | str = "gold", s: Column | str = "silver", e: Column | str = "euro") -> Column:
    """Value in ``unit`` (``gold``, ``silver`` or ``euro``)."""
    fns = {"gold": value_in_gold, "silver": value_in_silver, "euro": value_in_euro}
    if unit not in fns:
        raise ValueError(f"unknown unit {unit!r}")
    return fns[unit](g, s, e)


def value_key_euro(g: Column | str = "gold", s: Column | str = "silver", e: Column | str = "euro") -> Column:
    """Ten times the value in euro as an exact BIGINT (520g + 52s + 10e).

    Ranking by this key orders vaults by value without floating-point ties or splits.
    """
    return _as_column(g) * F.lit(520) + _as_column(s) * F.lit(52) + _as_column(e) * F.lit(10)
