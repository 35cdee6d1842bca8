"""Sharding, lexical search and whitening against brute force. All texts and vectors are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from fundlake.llm import lexical_search, sharding, whitening

WORDS = "The old river runs past a quiet mill ÉTÉ ñandú 42 green stones towards some distant sea".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def plain_shards(rows, n_shards):
    """(key, size) rows in order to (key, size, shard, slot)."""
    total, ahead, slots, out = sum(s for _, s in rows), 0, Counter(), []
    for key, size in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        shard = (2 * ahead + size) * n_shards // (2 * total)
        out.append((key, size, shard, slots[shard]))
        ahead, slots[shard] = ahead + size, slots[shard] + 1
    return out


def test_shards_equal_a_running_sum(spark):
    texts = [None, "", "é", prose(1, 3000), *[prose(k, k % 90) for k in range(400)]]
    docs = spark.createDataFrame([(i * 7 - 50, t, "clash", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, shard string, slot int")
    sized = docs.repartition(5).select("doc_id", sharding.text_size("text").alias("size"), "shard")
    got = sorted(map(tuple, sharding.assign_shards(sized, 7).collect()))
    assert got == plain_shards([(i * 7 - 50, len((t or "").encode()) + 8) for i, t in enumerate(texts)], 7)


def test_shards_of_repeated_and_missing_keys(spark):
    rows = [(None, 10)] * 500 + [(3, 10)] * 300 + [(9, 10)] * 200
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, size bigint").repartition(6), 10).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(10) for k in range(100)]
    assert [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))] == [k for k, _ in rows]
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id bigint, size bigint"), 10).count() == 0


def test_written_shards_hold_all_columns_in_order(spark, scratch):
    docs = spark.createDataFrame([(i, prose(i, 20), "x") for i in range(60)] + [(None, None, None)], "doc_id bigint, text string, source string")
    stored = sharding.write_shards(docs, 4, f"{scratch}/shards")
    assert sorted(map(str, stored.select(*docs.columns).collect())) == sorted(map(str, docs.collect()))
    for shard in range(4):
        assert [r.slot for r in spark.read.parquet(f"{scratch}/shards/shard={shard}").coalesce(1).orderBy("doc_id").collect()] == list(
            range(stored.where(f"shard = {shard}").count()))


def plain_ranking(documents, items, k):
    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(i, Counter(split(t))) for i, t in documents]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(w for _, b in bags for w in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            score = 0
            for w in split(text):
                if bag[w]:
                    m = 25 + 75 * bag.total() * n_docs // n_terms
                    score += floor(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10 ** 9 * bag[w] // (1000 * bag[w] + 8 * m))
            if score and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_terms", [5, 8192])
def test_ranking_equals_brute_force(spark, monkeypatch, block_terms):
    texts = [None, "", "...", "old", prose(5, 4000), *[prose(k, 3 + k % 40) for k in range(150)], *[prose(3, 12)] * 60]
    documents = [*enumerate(texts), (None, prose(3, 12)), (500, "x"), (500, "old sea")]
    items = [(1, prose(3, 12)), (2, "OLD old, river"), (3, None), (4, "unheard of"), (5, "..."), (6, "sea")]
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", 700)
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", 4)
    docs = spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id bigint, text string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id bigint, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(docs, queries, 10, block_terms).collect())) == plain_ranking(documents, items, 10)


def test_ranking_of_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "old")], "item_id bigint, text string")
    assert lexical_search.rank_documents(none, some, 3).count() == 0
    assert lexical_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), some.limit(0), 3).count() == 0


def test_tree_leaves_out_most_nodes_of_other_subjects():
    rng = np.random.default_rng(1)
    subject = np.repeat(np.arange(8), 100)
    term = (subject[:, None] * 50 + rng.permuted(np.tile(np.arange(50), (800, 1)), axis=1)[:, :10]).ravel()
    shard = lexical_search.Shard(np.arange(800), np.repeat(np.arange(800), 10), term, rng.integers(1, 1000, 8000))
    queries = lexical_search.Queries([0], {}, [np.arange(100, 120)], [np.ones(20, np.int64)])
    visited = lexical_search._search_shard(shard, queries, np.full(400, 7), [lexical_search.Best(3)])
    assert 0 < visited <= 8  # of 32 leaves


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id bigint, x array<bigint>")


def test_whitening_equals_numpy(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 256).astype(int)
    rows = [*enumerate(x.tolist()), *[(1000 + k, x[0].tolist()) for k in range(200)], (None, x[1].tolist())]
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 6 * 17)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 3)
    found = whitening.whiten(vectors(spark, rows).repartition(4), components=4)
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, :1:-1] / np.sqrt(variance[:1:-1])
    got = found.rows.withColumn("deviation", whitening.deviation(found.rows.x, found.fitted, found.sums)).collect()
    assert found.fitted == 300 and len(got) == len(rows)
    np.testing.assert_allclose(found.explained, variance[:1:-1] / variance.sum())
    assert found.identity_error < 1e-9
    sign = np.sign(next(np.array(r.whitened) for r in got if r.id == 5) * expected[5])
    for r in got:
        at = 1 if r.id is None else 0 if r.id >= 1000 else r.id
        np.testing.assert_allclose(np.array(r.whitened) * sign, expected[at], atol=1e-9)
        assert r.deviation == int(((300 * x[at] - x.sum(0)) ** 2).sum())


@pytest.mark.parametrize("rows, components", [([], 0), ([(1, [])], 0), ([(1, [5, 5])] * 3, 0), ([(1, [0, 0]), (2, [3]), (2, [3])], 1)])
def test_whitening_without_variance(spark, rows, components):
    found = whitening.whiten(vectors(spark, rows), components=4)
    assert [len(r.whitened) for r in found.rows.collect()] == [components] * len(rows)
    assert len(found.explained) == components


def test_deviation_beyond_a_long_is_null(spark):
    row = vectors(spark, [(1, [2 ** 40, 0]), (2, [1, 0])])
    assert [r[0] for r in row.select(whitening.deviation(row.x, 2, [3, -1])).collect()] == [None, 2]
