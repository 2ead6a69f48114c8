"""Changes of a vault's usual inflow against a plain search over whole series of days."""

import datetime as dt
import random

from pyspark.sql import functions as F

from coffer.operators import balances

START = dt.datetime(2026, 1, 1, 12)
DAYS = 10


def plain_breaks(series, least):
    """(day, strength) of the breaks in one vault's coins per day, in tenths of a euro."""
    strengths = {}
    for d in range(DAYS, len(series) - DAYS + 1):
        before, after = series[d - DAYS : d], series[d : d + DAYS]
        means = [sum(x) / DAYS for x in (before, after)]
        spread = sum(sum(v * v for v in x) / DAYS - m * m for x, m in zip((before, after), means))
        strengths[d] = round(abs(means[1] - means[0]) / ((max(spread, 0) / DAYS) ** 0.5 + 1), 6)
    strong = {d: s for d, s in strengths.items() if s >= least}
    return [
        (d, s) for d, s in strong.items()
        if s == max(strong.get(e, 0) for e in range(d - DAYS, d + DAYS + 1)) and s > max(strong.get(e, 0) for e in range(d - DAYS, d))
    ]


def test_breaks_match_a_plain_search(spark):
    draw = random.Random(8)
    rates = {1: [3] * 90, 2: [1] * 40 + [9] * 50, 3: [6] * 45 + [0] * 45, 4: [0] * 30 + [5] * 30 + [1] * 30, 5: [2] * 90}
    series = {v: [max(0, r + draw.randint(-1, 1)) if r else 0 for r in days] for v, days in rates.items()}
    series[5] = [2] * 50 + [4] * 40
    rows = [(v, "euro", START + dt.timedelta(days=d)) for v, days in series.items() for d, n in enumerate(days) for _ in range(n)]
    rows += [(None, "gold " * 50, START + dt.timedelta(days=60)), (1, None, None)]
    entries = spark.createDataFrame(rows, "vault_id bigint, content string, booked_at timestamp").repartition(4)
    found = balances.flow_breaks(entries, DAYS, 4.0)
    first = F.lit(START.date())
    got = sorted((r.vault_id, r.d, r.strength) for r in found.select("vault_id", F.date_diff("day", first).alias("d"), "strength").collect())
    # Days without entries can break only right after one with entries.
    wanted = sorted((v, d, s) for v, days in series.items() for d, s in plain_breaks([10 * n for n in days], 4.0))
    assert got == wanted
    assert {2, 3, 5} <= {v for v, _, _ in got} and 1 not in {v for v, _, _ in got}
    assert balances.flow_breaks(entries.limit(0), DAYS, 4.0).count() == 0
