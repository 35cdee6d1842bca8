"""Ranked lexical search: the documents that score highest for each query text, exactly.

A score is an inner product of whole numbers: how often the query has a term times the term's
rarity, times how much the document is about the term. So every document is a sparse vector
over the queries' terms. Tasks gather the vectors of their partition into shards and build a
ball tree over each: a node knows the centre of its vectors, the radius around it, and how far
they reach along each axis. No vector of a node can score above what these allow, so each
query visits the nodes best bound first and stops as soon as no bound reaches what it has
found. Bounds are rounded up, and scores at the leaves are computed in whole numbers.

Sparse vectors lie far from any centre, so the radius alone rules out groups of copies but
little else. The reach along the query's own axes rules out most other nodes.

Queries are searched in blocks of bounded size, each of them against all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from math import floor, log
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from fundlake.llm.decontamination import words
from fundlake.llm.texts import column_bytes, text_batches
from fundlake.session import materialize

#: Different terms and queries in a block. A query with more terms has a block of its own.
BLOCK_TERMS, BLOCK_QUERIES = 8_192, 1_024
#: Documents times terms in a shard (64 MB), and documents in a leaf.
SHARD_CELLS, LEAF_DOCUMENTS = 1 << 24, 32
#: Parts in which the tasks' finds for a query are merged first.
MERGE_PARTS = 32


class Queries(NamedTuple):
    """A block of queries: their ids, the numbers of all terms, and each query's terms with counts."""

    ids: list[Any]
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def query_blocks(queries: DataFrame, block_terms: int) -> Iterator[Queries]:
    """Read (item_id, text) one partition at a time and group them into blocks. Texts without terms are left out."""
    block = Queries([], {}, [], [])
    for item, text in queries.select("item_id", "text").toLocalIterator():
        found = Counter(words((text or "").encode("utf-8", "surrogatepass")))
        if not found:
            continue
        if block.ids and (len(block.vocabulary.keys() | found.keys()) > block_terms or len(block.ids) == BLOCK_QUERIES):
            yield block
            block = Queries([], {}, [], [])
        block.ids.append(item)
        block.terms.append(np.array([block.vocabulary.setdefault(w, len(block.vocabulary)) for w in found]))
        block.counts.append(np.array(list(found.values()), np.int64))
    if block.ids:
        yield block


def _count_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """A text's number of terms, and the terms of ``vocabulary`` in it with their counts."""
    get, size = vocabulary.get, len(vocabulary)
    for batch in batches:
        lengths, found = [], []
        for row, text in enumerate(column_bytes(batch, "text")):
            split = words(text)
            lengths.append(len(split))
            ids = np.array([get(w, -1) for w in split], np.int64)
            found.append(ids[ids >= 0] + row * size)
        keys, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
        ends = pa.array(np.searchsorted(keys, np.arange(len(lengths) + 1) * size).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array((keys % size).astype(np.int32))),
             pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32)))], names=["doc_id", "length", "terms", "counts"])


class Shard(NamedTuple):
    """Document vectors: entry i says that document ``row[i]`` has ``value[i]`` at ``term[i]``."""

    ids: np.ndarray
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray


class BallTree:
    """A complete binary tree over a shard's vectors; node i has the children 2i + 1 and 2i + 2.

    Each node is split in half along the line between two vectors that lie far apart. ``centres``
    and ``reach`` (the largest value) hold a row per term and a column per node.
    """

    def __init__(self, shard: Shard, scale: np.ndarray):
        """``scale`` stretches each term's axis, which makes the balls tight where queries look."""
        n, width = len(shard.ids), len(scale)
        row, term, value = shard.row, shard.term, shard.value * scale[shard.term]
        square = np.bincount(row, value ** 2, n)
        self.levels = max(0, int(np.ceil(np.log2(n / LEAF_DOCUMENTS))))
        node, order = np.zeros(n, np.int64), np.arange(n)
        starts = np.array([0, n])
        centres, radii = [], []
        for level in range(self.levels + 1):
            count = 1 << level
            centre = np.bincount(node[row] * width + term, value, count * width).reshape(count, width) / np.diff(starts)[:, None]
            apart = square - 2 * np.bincount(row, value * centre[node[row], term], n) + (centre ** 2).sum(1)[node]
            # Cancellation costs at most a tiny share of the squares themselves.
            apart = np.maximum(apart, 0) + 1e-12 * square.max()
            centres.append(centre)
            radii.append(np.sqrt(np.maximum.reduceat(apart[order], starts[:-1])))
            if level < self.levels:
                one = self._farthest(apart, order, starts)
                along = self._products(one, node, row, term, value, n, width)
                other = self._farthest(square - 2 * along, order, starts)
                along -= self._products(other, node, row, term, value, n, width)
                order = np.lexsort((along, node))
                middle = (starts[:-1] + starts[1:]) // 2
                starts = np.sort(np.concatenate([starts, middle]))
                node = np.empty(n, np.int64)
                node[order] = np.repeat(np.arange(2 * count), np.diff(starts))
        self.centres, self.radii = np.ascontiguousarray(np.concatenate(centres).T), np.concatenate(radii)
        reach = np.zeros(width << self.levels)
        np.maximum.at(reach, node[row] * width + term, value)
        boxes = [reach.reshape(-1, width)]
        while len(boxes[0]) > 1:
            boxes.insert(0, np.maximum(boxes[0][::2], boxes[0][1::2]))
        self.reach = np.ascontiguousarray(np.concatenate(boxes).T)
        self.order, self.starts = order, starts

    @staticmethod
    def _farthest(apart: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The document with the largest value in each node."""
        return np.array([order[a + apart[order[a:b]].argmax()] for a, b in zip(starts, starts[1:])])

    @staticmethod
    def _products(chosen: np.ndarray, node: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray, n: int, width: int) -> np.ndarray:
        """Inner product of every document with its node's chosen document."""
        dense = np.zeros((len(chosen), width))
        mine = chosen[node[row]] == row
        dense[node[row[mine]], term[mine]] = value[mine]
        return np.bincount(row, value * dense[node[row], term], n)


class Best:
    """The k highest scores of a query so far, with the smaller id first among equals."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def worst(self) -> int:
        """No score below this is wanted."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        wanted = scores >= self.worst()
        if wanted.any():
            scores, ids = np.concatenate([self.scores, scores[wanted]]), np.concatenate([self.ids, ids[wanted]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def _search_shard(shard: Shard, queries: Queries, rarity: np.ndarray, best: list[Best]) -> int:
    """Bring ``best`` up to date with the shard's documents; returns how many leaves were scored."""
    scale = np.sqrt(rarity)
    tree = BallTree(shard, scale)
    n, width = len(shard.ids), len(rarity)
    place = np.empty(n, np.int64)
    place[tree.order] = np.arange(n)
    ids = shard.ids[tree.order]
    about = np.zeros((width, n), np.int32)
    about[shard.term, place[shard.row]] = shard.value
    first_leaf = (1 << tree.levels) - 1
    visited = 0
    for terms, counts, found in zip(queries.terms, queries.counts, best):
        stretched = counts * scale[terms]
        bounds = np.minimum(stretched @ tree.centres[terms] + np.linalg.norm(stretched) * tree.radii, stretched @ tree.reach[terms])
        bounds = (bounds * (1 + 1e-9) + 1).tolist()
        weights = counts * rarity[terms]
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heappop(heap)
            if -bound < found.worst():
                break
            if node >= first_leaf:
                a, b = tree.starts[node - first_leaf], tree.starts[node - first_leaf + 1]
                found.add(weights @ about[terms, a:b], ids[a:b])
                visited += 1
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(heap, (max(bound, -bounds[child]), child))
    return visited


def _search(batches: Iterator[pa.RecordBatch], queries: Queries, rarity: np.ndarray, k: int, item_type: pa.DataType,
            first_item: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of the partition for each query."""
    best = [Best(k) for _ in queries.ids]
    limit = max(1, SHARD_CELLS // len(rarity))
    held: list[pa.RecordBatch] = []

    def close() -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = (table.column(c).combine_chunks() for c in ("terms", "counts"))
        row = np.repeat(np.arange(len(table)), np.diff(terms.offsets.to_numpy()))
        tf = counts.flatten().to_numpy().astype(np.int64)
        value = 1_000_000_000 * tf // (1000 * tf + 8 * table.column("stretch").to_numpy()[row])
        _search_shard(Shard(table.column("doc_id").to_numpy(), row, terms.flatten().to_numpy().astype(np.int64), value), queries, rarity, best)
        held.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, limit):
            part = batch.slice(at, limit)
            if sum(b.num_rows for b in held) + part.num_rows > limit:
                close()
            held.append(part)
    if held:
        close()
    size = [len(b.ids) for b in best]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.arange(len(best)) + first_item, size)), pa.array([i for i, s in zip(queries.ids, size) for _ in range(s)], item_type),
         pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
        names=["item", "item_id", "doc_id", "score"])


def _top(found: DataFrame, k: int, *keys: Any) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """(item_id, rank, doc_id, score): up to ``k`` documents with the highest scores above 0 per query.

    Terms are the words of :func:`fundlake.llm.decontamination.words`. Ties go to the smaller
    doc_id. Null and empty texts have no terms: such documents count nowhere, such queries have no rows.
    Documents without id take part in all counts but are not returned. Rows that repeat a document's or
    a query's id are documents or queries of their own.
    """
    spark = documents.sparkSession
    text_batches(spark)
    docs = documents.select(F.col("doc_id").cast("bigint"), "text")
    item_kind = queries.schema["item_id"].dataType
    kind = f"item bigint, item_id {item_kind.simpleString()}, doc_id bigint, score bigint"
    found = spark.createDataFrame([], kind)
    items = 0
    for block in query_blocks(queries, block_terms):
        vectors = materialize(docs.mapInArrow(partial(_count_terms, vocabulary=block.vocabulary),
                                              "doc_id bigint, length bigint, terms array<int>, counts array<int>"), "term_counts")
        n_docs, n_terms = vectors.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        if not n_docs:
            break
        holding = np.zeros(len(block.vocabulary), np.int64)
        for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[term] = count
        rarity = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)
        # Long documents need a term more often. The product can exceed a long.
        stretch = F.expr(f"25 + (cast(75 * length as decimal(38,0)) * {n_docs}) div {n_terms}").alias("stretch")
        searched = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", stretch, "terms", "counts").mapInArrow(
            partial(_search, queries=block, rarity=rarity, k=k, item_type=to_arrow_type(item_kind), first_item=items), kind)
        found = found.unionByName(materialize(searched, "ranked_documents"))
        items += len(block.ids)
    merged = _top(found, k, "item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS)))
    return _top(merged, k, "item").select("item_id", "rank", "doc_id", "score")
