"""Reference SQL fragments shared by the DuckDB statements of the plans.

The statements run over views named ``vault_entries`` and ``vault_master`` and state
what a plan returns independently of Spark; the tests compare the two.
"""

from __future__ import annotations


def coin_sql(token: str, text: str = "content") -> str:
    """Non-overlapping occurrences of ``token`` in ``text``, 0 for null text, as BIGINT."""
    return f"CAST(coalesce((length({text}) - length(replace({text}, '{token}', ''))) // {len(token)}, 0) AS BIGINT)"


COINS_SQL = f"{coin_sql('gold')} AS gold, {coin_sql('silver')} AS silver, {coin_sql('euro')} AS euro"

BALANCES_SQL = f"""
SELECT vault_id, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
       CAST(sum(euro) AS BIGINT) AS euro
FROM (SELECT vault_id, {COINS_SQL} FROM vault_entries) t
GROUP BY vault_id
"""

JOINED_SQL = f"""
SELECT b.vault_id, b.gold, b.silver, b.euro, m.name, m.location, m.updated_at
FROM ({BALANCES_SQL}) b JOIN vault_master m ON b.vault_id = m.vault_id
"""


def totals_sql(group: str) -> str:
    return f"""
SELECT {group}, CAST(sum(gold) AS BIGINT) AS gold, CAST(sum(silver) AS BIGINT) AS silver,
       CAST(sum(euro) AS BIGINT) AS euro
FROM ({JOINED_SQL}) j GROUP BY {group}
"""


def leaders_sql(group: str, coin: str) -> str:
    return f"""
WITH t AS ({totals_sql(group)})
SELECT {group}, {coin} FROM t WHERE {coin} = (SELECT max({coin}) FROM t)
"""
