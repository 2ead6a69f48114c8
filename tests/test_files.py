"""Delimited files: validation against a brute-force line splitter, round trips, binding, overwrite."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from coffer.sources import files

# Made-up ledger lines for the test, covering the malformed kinds the loader must catch.
LEDGER_LINES = [
    "vaultId,content",
    "1,gold silver",
    '2,"gold, west ""sealed"" bag"',
    "3,",
    '4,""',
    '5," outer spaces "',
    "v6,letters in id",
    "7.5,decimal id",
    "99999999999999999999,too large",
    ",missing id",
    "8",
    "9,a,b",
    "",
    "vaultId,content",
    "-10,negative id",
    "0011,leading zeros",
    "12,😀 金 €",
]


def split_line(line):
    """Brute-force RFC 4180 split of one line: list of (text, quoted)."""
    fields, cur, quoted, in_q, i = [], "", False, False, 0
    while i < len(line):
        ch = line[i]
        if in_q:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur += '"'
                i += 1
            elif ch == '"':
                in_q = False
            else:
                cur += ch
        elif ch == '"' and cur == "":
            in_q, quoted = True, True
        elif ch == ",":
            fields.append((cur, quoted))
            cur, quoted = "", False
        else:
            cur += ch
        i += 1
    fields.append((cur, quoted))
    return fields


def expected(lines, n_fields):
    good, bad = [], []
    for no, line in enumerate(lines, start=1):
        if no == 1 or line.strip() == "":
            continue
        f = split_line(line)
        vid = f[0][0]
        ok = len(f) == n_fields and vid.lstrip("-").isdigit() and vid.count("-") <= 1 and (not vid.startswith("-") or len(vid) > 1)
        ok = ok and vid[0] in "-0123456789" and -(2**63) <= int(vid) < 2**63 if ok else False
        if ok:
            vals = [None if (t == "" and not q) else t for t, q in f[1:]]
            good.append((int(vid), *vals, "ledger/a.csv", no))
        else:
            bad.append(("ledger/a.csv", no, line))
    return good, bad


@pytest.fixture()
def landed(tmp_path):
    root = tmp_path / "landing"
    (root / "ledger").mkdir(parents=True)
    (root / "ledger" / "a.csv").write_text("\n".join(LEDGER_LINES) + "\n", encoding="utf-8")
    (root / "master").mkdir()
    (root / "master" / "m.csv").write_text('vaultId,name,location\n1,"ash, vault",North\n2,birch\n3x,cedar,South\n4,,\n', encoding="utf-8")
    return str(root)


# Made-up master rows with awkward text for the round trips.
ODD = [
    (1, "plain", "North", dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
    (2, "", " outer ", dt.datetime(2026, 2, 3, 4, 5, 6, 789012)),
    (3, None, 'say "hi", ok', dt.datetime(2026, 3, 1)),
    (3, None, 'say "hi", ok', dt.datetime(2026, 3, 1)),
    (4, "São Tildevo", "Nørrevik Øst 😀", dt.datetime(2026, 6, 30, 23, 59, 59, 999999)),
    (5, "\\N", "null", dt.datetime(2026, 1, 1)),
]
ODD_SCHEMA = "vault_id BIGINT, name STRING, location STRING, updated_at TIMESTAMP"


def test_single_sorted_csv_part(spark, tmp_path):
    keys = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), F.lit(1).alias("v"))
    df = keys.union(spark.createDataFrame([(None, 1)], "k BIGINT, v INT"))
    path = tmp_path / "out"
    files.write_csv(df.repartition(5), str(path), order_by=[F.col("k").asc_nulls_first()])
    parts = sorted(path.glob("part-*.csv"))
    assert len(parts) == 1
    lines = parts[0].read_text().splitlines()
    assert lines[0] == "k,v" and lines[1] == ",1" and [int(x.split(",")[0]) for x in lines[2:]] == list(range(1000))
