"""Estimates checked against exact answers computed independently with DuckDB."""

import math
import os

import duckdb
import pytest

from coffer.plans import estimates

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW vault_entries AS SELECT * FROM read_parquet('{tables_dir}/vault_entries.parquet')")
    return con.execute(sql).fetchall()


_VALUES = """
SELECT 52.0 * g + CAST(5.2 AS DOUBLE) * s + e AS v FROM (
  SELECT vault_id,
    sum(coalesce((length(content) - length(replace(content, 'gold', ''))) // 4, 0)) AS g,
    sum(coalesce((length(content) - length(replace(content, 'silver', ''))) // 6, 0)) AS s,
    sum(coalesce((length(content) - length(replace(content, 'euro', ''))) // 4, 0)) AS e
  FROM vault_entries WHERE vault_id IS NOT NULL GROUP BY vault_id) b
"""


@pytest.fixture(params=FOLDERS)
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(path, "vault_entries.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def test_distinct_vaults_within_two_percent(spark, tables_dir):
    exact = _duck(tables_dir, "SELECT count(DISTINCT vault_id) + max(CASE WHEN vault_id IS NULL THEN 1 ELSE 0 END) FROM vault_entries")[0][0]
    got = estimates.approx_distinct_vaults(spark, tables_dir).first()[0]
    assert abs(got - exact) <= 0.02 * exact


def test_quantiles_within_one_percent_of_rank(spark, tables_dir):
    values = sorted(v for (v,) in _duck(tables_dir, _VALUES))
    n = len(values)
    got = {r.q: r.value_euro for r in estimates.approx_wealth_quantiles(spark, tables_dir).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, rel_tol=1e-12)]
        assert ranks, f"{v} is not one of the values"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_busiest_vaults_bounds(spark, tables_dir):
    counts = dict(_duck(tables_dir, "SELECT vault_id, count(*) FROM vault_entries WHERE vault_id IS NOT NULL GROUP BY vault_id"))
    total = _duck(tables_dir, "SELECT count(*) FROM vault_entries")[0][0]
    got = {r.vault_id: r.entries for r in estimates.approx_busiest_vaults(spark, tables_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.001 * total for k in got)
    assert 1007 in got


def test_distinct_counts_null_once_and_empty_is_zero(spark):
    from coffer.operators.approx import approx_distinct

    df = spark.createDataFrame([(1,), (2,), (None,), (None,), (2,)], "vault_id BIGINT")
    assert approx_distinct(df).first()[0] == 3.0
    assert approx_distinct(df.limit(0)).first()[0] == 0.0


def test_estimates_on_empty_and_null_only_input(spark):
    from coffer.operators.approx import approx_quantiles, hot_keys

    empty = spark.createDataFrame([], "vault_id BIGINT, v DOUBLE")
    assert approx_quantiles(empty, "v").count() == 0
    assert hot_keys(empty).count() == 0
    nulls = spark.createDataFrame([(None, 1.0)] * 5, "vault_id BIGINT, v DOUBLE")
    assert hot_keys(nulls).count() == 0
    assert sorted(r.q for r in approx_quantiles(nulls, "v").collect()) == [0.5, 0.9, 0.99]


def test_hot_keys_exact_counts_on_a_skewed_key(spark):
    from coffer.operators.approx import hot_keys

    # Made-up skew: key 7 holds a third of the rows, key 8 exactly 1%, the rest are singletons.
    rows = [(7,)] * 1000 + [(8,)] * 30 + [(i,) for i in range(100, 2070)]
    got = {r.vault_id: r.entries for r in hot_keys(spark.createDataFrame(rows, "vault_id BIGINT")).collect()}
    assert got == {7: 1000, 8: 30}
