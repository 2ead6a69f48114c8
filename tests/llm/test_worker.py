import os

from coffer.llm import bpe, simhash, toxicity, worker


def test_an_operator_frees_what_another_one_kept():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = open(path, encoding="utf-8").read()
    vocabulary = bpe._vocabulary(definition)
    vocabulary.encode(b"kept words")
    assert bpe._vocabulary(definition) is vocabulary and vocabulary.kept
    worker.claim(toxicity._forget_words)
    toxicity._hashed(b"other words")
    assert bpe._loaded.cache_info().currsize == 0 and toxicity._word_hashes
    worker.claim()
    assert not toxicity._word_hashes


def test_word_stores_are_empty_after_the_next_operator(spark, monkeypatch):
    # Workers are shared only under equal environments, so all three jobs run in one worker of their own.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_OF", "test_word_stores")
    docs = spark.createDataFrame([(1, "some words"), (2, "more words")], "doc_id bigint, text string").coalesce(1)
    model = toxicity.Model(*(x[:0] for x in bpe.np.ones((2, 1), int)))
    toxicity.with_score(docs, model).collect()
    simhash.fingerprints(docs, 3).collect()

    def kept(batches):
        for b in batches:
            yield b.slice(0, 1).from_pydict({"words": [len(toxicity._word_hashes)]})

    assert {r.words for r in docs.mapInArrow(kept, "words bigint").collect()} == {0}
