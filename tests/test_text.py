import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coffer.functions.text import substring_count, token_columns


CASES = [
    ("goldgold", "gold", 2),
    ("golden marigold", "gold", 2),
    ("neuron europe", "euro", 2),
    ("Gold GOLD", "gold", 0),
    ("gogoldld", "gold", 1),
    ("aaaaa", "aa", 2),
    ("a.b axb", "a.b", 1),
    ("\U0001f600gold\U0001f600", "\U0001f600", 2),
    ("göld ＧＯＬＤ", "gold", 0),
    ("", "gold", 0),
    (None, "gold", None),
]


def test_substring_count_cases(spark):
    df = spark.createDataFrame([(i, t, tok) for i, (t, tok, _) in enumerate(CASES)], "i INT, t STRING, tok STRING")
    got = {}
    for i, (_, tok, _) in enumerate(CASES):
        got[i] = df.where(F.col("i") == i).select(substring_count("t", tok)).first()[0]
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def test_empty_token_is_an_error():
    with pytest.raises(ValueError):
        substring_count("t", "")
    with pytest.raises(ValueError):
        token_columns("t", ["gold", ""])


def test_null_text_counts_zero_in_token_columns(spark):
    df = spark.createDataFrame([(None,), ("gold silver euro gold",)], "t STRING")
    assert [tuple(r) for r in df.select(*token_columns("t", ["gold", "silver", "euro"])).collect()] == [(0, 0, 0), (2, 1, 1)]


@settings(max_examples=25, deadline=None)
@given(
    texts=st.lists(st.text(alphabet="gold silvereuro€🪙Gé ,", max_size=40), min_size=1, max_size=8),
    token=st.sampled_from(["gold", "o", "ld", "euro", "🪙", "€", "gg"]),
)
def test_substring_count_equals_python_count(spark, texts, token):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = [r[0] for r in df.orderBy("i").select(substring_count("t", token)).collect()]
    assert got == [t.count(token) for t in texts]
