import itertools
import random

from coffer.llm import jaccard_join
from tests.llm.documents import ROWS, make


def plain_set(text, length=5):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def plain_components(rows, percent=80):
    """(doc_id, set size, smallest linked id) of every row, from all pairs."""
    sets = [plain_set(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted((rows[i][0], len(sets[i]), min(groups[root(i)])) for i in range(len(rows)))


def found(docs, **how):
    return sorted(map(tuple, jaccard_join.near_duplicates(docs, **how).collect()))


def test_components_match_all_pairs(spark):
    draw = random.Random(3)
    word = lambda: "w%d" % draw.randrange(5000)
    passage = [word() for _ in range(30)]
    texts = []
    for base in range(12):
        original = [word() for _ in range(draw.choice([4, 9, 60, 150]))]
        if base % 3 == 0:
            original[2:2] = passage
        for _ in range(draw.choice([1, 2, 25])):
            copy = list(original)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word()]) for _ in range(20)] + [" ".join(word() for _ in range(40)) for _ in range(60)]
    rows = list(enumerate(texts + texts[:10]))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    wanted = plain_components(rows)
    assert found(docs) == wanted
    assert len({c for _, _, c in wanted}) < len(rows) - 50


def test_exact_threshold(spark):
    # 13 words make nine n-grams; one more word at the end makes a tenth, and two changed ends leave 8 of 10 shared.
    words = [f"w{i}" for i in range(14)]
    rows = [(1, " ".join(words[:13])), (2, " ".join(words)), (3, " ".join(words[1:] + ["x", "y"])), (4, " ".join(["z"] + words[:12] + ["q"]))]
    assert found(spark.createDataFrame(rows, "doc_id bigint, text string")) == plain_components(rows)


def test_odd_rows(spark):
    assert found(make(spark).withColumnRenamed("size", "grams")) == plain_components([(r[0], r[1]) for r in ROWS])
    assert found(make(spark, [])) == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (None, None), (3, "")], "doc_id bigint, text string")
    assert sorted(map(tuple, jaccard_join.near_duplicates(docs).collect()), key=repr) == [(3, 0, 3), (None, 0, None), (None, 2, None), (None, 2, None)]
