import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coffer.llm import bpe
from tests.llm.documents import ROWS, make

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def published():
    return Tokenizer.from_file(PATH)


def test_documents_match_the_published_tokenizer(spark, published):
    tokenizer = bpe.load_tokenizer(spark, PATH)
    coded = make(spark).select("doc_id", "text", bpe.encode("text", tokenizer).alias("ids"))
    for r in coded.withColumn("decoded", bpe.decode("ids", tokenizer)).collect():
        wanted = published.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == wanted
        assert r.decoded == published.decode(wanted, skip_special_tokens=False)
    assert make(spark, []).select(bpe.encode("text", tokenizer)).count() == 0
    assert len(ROWS) == coded.count()


def test_any_text(published):
    vocabulary = bpe.Vocabulary(open(PATH, encoding="utf-8").read())
    # Letters that newer Unicode versions added are left out: libraries class them by the version they know.
    known = st.characters(codec="utf-8", max_codepoint=0x24F) | st.sampled_from("ΣσςΑİ中文字🏖́  '<|>")

    @settings(max_examples=300, deadline=None)
    @given(st.text(known))
    def check(text):
        ids = memoryview(vocabulary.encode(text.encode())).cast("i").tolist()
        assert ids == published.encode(text, add_special_tokens=False).ids

    check()
