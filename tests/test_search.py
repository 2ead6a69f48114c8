"""The stored search index of notes."""

from coffer.operators import search
from tests.conftest import rows


def test_postings_count_every_word_of_a_text(spark, tmp_path):
    notes = spark.createDataFrame([(1, "b a B, c a b"), (2, "x"), (3, " - "), (4, None)], "entry_id bigint, content string")
    search.write_index(notes, str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/words").select("entry_id", "word", "occurs", "n_words")
    assert rows(found) == [(1, "a", 2, 6), (1, "b", 3, 6), (1, "c", 1, 6), (2, "x", 1, 1)]
