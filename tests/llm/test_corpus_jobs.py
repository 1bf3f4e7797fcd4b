"""Corpus jobs over small made-up tables with odd rows, against plain-Python results."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from claimlake.llm import bpe, jobs, line_dedup, mixing, packing, sharding, simhash
from tests.llm import expected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi".split()


def made_up():
    """Documents with shared lines, copies, near copies, nulls, blanks and one very long text."""
    rng = random.Random(11)

    def line(n):
        return " ".join(rng.choice(WORDS) + str(rng.randint(0, 300)) for _ in range(n))

    shared = ["All rights reserved; see the licence for the terms of use", line(9), line(10)]
    rows = []
    for k in range(160):
        lines = [line(rng.randint(1, 25)) for _ in range(rng.randint(1, 6))]
        if k % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), rng.choice(["  ", "\t", ""]) + rng.choice(shared).upper() + " \r")
        rows.append("\n".join(lines))
    long_text = rows[7]
    rows += [rows[0]] * 12 + [long_text + " tail", long_text.upper()]
    rows += [None, "", " \n\t", "\n\n", "!!! 12", "word", "Ünï cödé <|endoftext|> 🙂", "same words here again " * 30, line(30_000)]
    sources = [None, "b", "a", "Z", "é"]
    return [(3 * k + 5, t, rng.choice(["en", "de", None]), "b" if k % 3 else sources[k % 5], None) for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(1, "u", "<article><p>One &amp; two.</article>"), (2, None, None), (3, "u", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def test_packing_loses_nothing(spark, rows, folder):
    library, pieces = Tokenizer.from_file(bpe.default_tokenizer()), defaultdict(list)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    library.encode_special_tokens = True
    packed = packing.pack_documents(docs, packing.load_ranks(spark), width=128).collect()
    for r in packed:
        ids, positions = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == len(positions) == 128
        for a, b, doc, offset in zip(r["cu_seqlens"], r["cu_seqlens"][1:], r["doc_ids"], r["doc_offsets"], strict=False):
            pieces[doc].append((offset, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    for doc_id, text, *_ in rows:
        assert sum((ids for _, ids in sorted(pieces[doc_id])), []) == library.encode(text or "", add_special_tokens=False).ids + [50256]
    assert sum(r["cu_seqlens"][-1] for r in packed) > 0.97 * 128 * len(packed)
    assert len({(r["task"], r["row"]) for r in packed}) == len(packed)


def test_shards_have_near_equal_bytes(spark, rows, folder):
    got = jobs.document_shards(spark, folder).collect()
    sizes = {i: len((t or "").encode()) + 16 for i, t, *_ in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in got} == {
        i: (sizes[i], zlib.crc32((t or "").encode())) for i, t, *_ in rows
    }
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_hot_group_is_split_and_small_groups_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    df = spark.range(6000).selectExpr("id", "1 + id % 5 as size", "if(id % 3 = 0, 'hot', cast(id div 4 as string)) as text", "'x' as shard")
    got = sharding.assign_shards(df, 10, "size", "text", "id").collect()
    total, groups = Counter(), defaultdict(set)
    for r in got:
        total[r["shard"]] += r["size"]
        groups[r["text"]].add(r["shard"])
    assert sorted(total) == list(range(10)) and max(total.values()) - min(total.values()) < 0.05 * sum(total.values()) / 10
    assert len(groups.pop("hot")) > 2 and all(len(g) == 1 for g in groups.values())


def test_ids_and_decoded_texts(spark, rows, folder):
    got = {r["doc_id"]: r for r in jobs.token_ids(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id]["decoded_sha256"] == expected.sha(text or "")


def test_shared_lines_stay_in_the_largest_document(spark, rows, folder):
    want = expected.kept_lines([r[:2] for r in rows])
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in jobs.shared_lines(spark, folder).collect()}
    assert got == {i: (n, d, expected.sha(t)) for i, (n, d, t) in want.items()}
    assert sum(d for _, d, _ in want.values()) > 20


def test_lines_of_repeated_rows_and_clashing_columns(spark):
    line = "x" * 40
    data = [(i, f"{line}\n{i}") for i in (1, 2, 3, 4, 4)] + [(None, line), (9, None)]
    df = spark.createDataFrame(data, "doc_id long, text string").withColumns({"keep": F.lit(1), "n_lines": F.lit(0), "row": F.lit(2)})
    got = sorted(((r["doc_id"], r["text"], r["n_lines"], r["keep"]) for r in line_dedup.drop_repeated_lines(df).collect()), key=str)
    assert got == sorted([(1, "1", 2, 1), (2, "2", 2, 1), (3, "3", 2, 1), *[(4, f"{line}\n4", 2, 1)] * 2, (None, "", 1, 1), (9, "", 1, 1)], key=str)


def test_near_duplicates_reach_the_smallest_id(spark, rows, folder):
    want = expected.near_duplicate_groups([r[:2] for r in rows])
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in jobs.near_duplicate_groups(spark, folder).collect()}
    assert got == want


def test_links_cross_every_way_to_differ(spark):
    rng = random.Random(9)
    values = set()
    for _ in range(60):
        a = rng.getrandbits(64)
        values |= {a, a ^ sum(1 << b for b in rng.sample(range(64), 3))}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.links_within(spark.createDataFrame(signed, "fp long"), 3).distinct()
    assert links.count() == 60


def test_statistics_and_verdicts(spark, rows, folder):
    got = {r["doc_id"]: r for r in jobs.quality_outliers(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        r = got[doc_id]
        assert tuple(r[1:7]) == expected.statistics(text), text
        assert not (r["base_failed"] and r["kept"])


def test_an_odd_document_is_rejected(spark, tmp_path):
    rng = random.Random(3)
    plain = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randint(40, 400))), "en", "s", None) for i in range(300)]
    odd = (999, " ".join(rng.choice(WORDS) + "%%%" for _ in range(100)), "en", "s", None)
    spark.createDataFrame([*plain, odd], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rejected = {r["doc_id"] for r in jobs.quality_outliers(spark, str(tmp_path)).collect() if not r["kept"] and not r["base_failed"]}
    assert rejected == {999}


def test_languages_of_all_documents(spark, rows, folder):
    got = {r["doc_id"]: r for r in jobs.document_languages(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id]["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert (got[doc_id]["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))


def test_pages_keep_their_rows(spark, folder):
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in jobs.page_articles(spark, folder).collect()}
    assert got == {1: ("One & two.", 10), 2: ("", 0), 3: ("", 0)}


def test_budgets_are_met(spark, monkeypatch):
    rng = random.Random(1)
    data = [(i, rng.choice(["a", "a", "a", "a", "b", "c", None]), rng.randint(0, 20)) for i in range(3000)] + [(7, "a", 5)] * 3
    df = spark.createDataFrame(data, "doc_id long, source string, size long").withColumn("range", F.lit("mine"))
    sizes = Counter()
    for _, s, n in data:
        sizes[s] += n
    want = expected.targets(dict(sizes))
    got = mixing.mix_sources(df, "size").collect()
    taken = Counter()
    for r in got:
        assert abs(r["target"] - want[r["source"]]) < 1e-6 and r["source_size"] == sizes[r["source"]] and r["range"] == "mine"
        assert r["copies"] <= 3 or not r["size"]
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= 20 for s in want) and len(got) == len(data)
    again = mixing.mix_sources(df.repartition(7), "size").collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_budgets_are_met_to_the_word(spark):
    rows = [(k, "big" if k < 3 else "b", 100_000 if k == 0 else 7 + k % 50) for k in range(4000)] + [(9000, None, 3)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), "size").collect()
    taken, target = Counter(), {}
    for r in got:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert dict(taken) == {s: int(t + 0.5) for s, t in target.items()}


def test_borders_leave_small_groups_whole(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 100)
    for seed in range(4):
        df = spark.range(40_000).selectExpr("id", "20 + id % 7 as size", f"xxhash64(id div 12, {seed}) as text")
        got = sharding.assign_shards(df, 40, "size", "text", "id").groupBy("text").agg(F.count_distinct("shard").alias("n"))
        assert got.where("n > 1").count() == 0


def test_very_long_runs_are_packed(spark):
    library = Tokenizer.from_file(bpe.default_tokenizer())
    encoding = packing._encoding(packing.load_ranks(spark).value)
    for run in (" ", "\n", "a", " \n"):
        for text in (run * 1_000_000, f"x{run * 300_000}y z", f"{run * 60_000}\n{run * 60_000}."):
            assert packing.encode(encoding, text) == library.encode(text, add_special_tokens=False).ids


def test_a_document_extreme_in_one_statistic_is_rejected(spark, tmp_path):
    rng = random.Random(14)

    def words(n):
        return [rng.choice(WORDS) for _ in range(n)]

    passage = words(23)
    odd = {
        900: " ".join(words(2500)),
        901: " ".join(w * 4 for w in words(240)),
        902: " ".join(w + "%" * (k % 3 == 0) for k, w in enumerate(words(240))),
        903: " ".join(words(180)) + "\n" + "\n".join(words(60)),
        904: " ".join([*words(100), *passage, *words(94), *passage]),
    }
    texts = {k: " ".join(words(rng.randint(200, 280))) for k in range(300)} | odd
    spark.createDataFrame([(k, t, "en", "s", None) for k, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.quality_outliers(spark, str(tmp_path)).collect()
    assert not any(r["base_failed"] for r in got)
    assert {r["doc_id"] for r in got if not r["kept"]} == set(odd)
