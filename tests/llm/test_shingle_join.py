"""Groups of similar documents against a comparison of every pair, on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from claimlake.llm import shingle_join
from tests.llm import expected


def families(seed):
    """Texts that differ from others by none to many words, short ones, and passages that many share."""
    rng = random.Random(seed)

    def words(n):
        return [f"w{rng.randint(0, 5000)}" for _ in range(n)]

    passage, texts = words(60), []
    for size in (3, 9, 12, 30, 60, 200, 900):
        for _ in range(6):
            first = words(size) + (passage if size > 100 else [])
            for _ in range(rng.choice([1, 2, 6])):
                copy = list(first)
                for _ in range(rng.choice([0, 1, 1, 2, size // 40, size // 25])):
                    copy[rng.randrange(len(copy))] = words(1)[0]
                texts.append(" ".join(copy[: len(copy) - rng.choice([0, 0, 1, size // 12])]))
    chain = words(400)
    for k in range(120):  # each is similar to the next ones only
        chain[3 * k] = f"new{k}"
        texts.append(" ".join(chain))
    texts += [None, "", " \n", "one", "One two", "one  two", "one two three", "a b c " * 50, texts[5].upper(), *[texts[7]] * 30]
    rng.shuffle(texts)
    return [(3 * k + 2, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("limits", [{}, {"group_sets": 7, "family_shingles": 4000}])
def test_groups_equal_a_comparison_of_all_pairs(spark, limits):
    rows = families(len(limits))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4).withColumn("key", F.lit("clash"))
    got = shingle_join.similar_documents(docs, 3, 90, **limits).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == expected.similar_documents(rows)
    assert len(got) == len(rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert shingle_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (4, "x y z"), (None, None), (9, "A B c d e f")]
    got = [tuple(r) for r in shingle_join.similar_documents(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (4, 1, 4), (None, 0, None), (9, 2, 4)], key=str)


def test_trees_leave_out_pairs_that_share_too_little():
    rng = random.Random(1)
    sets = []
    for _ in range(200):
        bits = sum(1 << b for b in rng.sample(range(1024), 200))
        sets.append((210, bits.to_bytes(128, "little")))
    tree = shingle_join.SignatureTree([*sets, sets[0], sets[0]], 90)
    assert [tree.component(k) == tree.component(0) for k in (1, 199, 200, 201)] == [False, False, True, True]
