"""Benchmark decontamination: find benchmark phrases in training documents.

Documents stay where Spark reads them. Each task gathers the documents of its
partition into shards of bounded size, builds an FM-index over a shard, searches all
benchmark phrases in it and merges the places found into spans of words. No document
is shuffled.

Only words that occur in the benchmark belong to the index's alphabet. Any other word
ends a run, and runs shorter than the shortest phrase are left out, because no phrase
can lie in them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.fm_index import FMIndex
from fundlake.llm.texts import column_bytes, text_batches
from fundlake.session import materialize

#: Words in a searched phrase; a shorter benchmark item is one phrase.
PHRASE_WORDS = 13
#: Benchmark words searched in one pass. This bounds what is sent to every task.
PASS_WORDS = 1_000_000
#: Indexed words and document bytes after which a shard is closed.
SHARD_WORDS, SHARD_BYTES = 400_000, 24_000_000

#: Lower-cases A-Z and blanks every ASCII byte that is neither letter nor digit.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))

_FOUND = "_fdl_found"
_FOUND_TYPE = ("struct<n_words:bigint,spans:array<struct<first:int,last:int>>,item_ids:array<string>>")


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class Phrases(NamedTuple):
    """The phrases of one pass: padded id rows, their lengths, and the items that hold each."""

    vocabulary: dict[bytes, int]
    ids: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def phrase_passes(benchmark: DataFrame, phrase_words: int, pass_words: int) -> Iterator[Phrases]:
    """Group the benchmark's phrases into passes of at most about ``pass_words`` words.

    Items arrive one partition at a time; a long item may continue in the next pass.
    """
    held: dict[tuple[bytes, ...], set[str]] = {}
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = words((text or "").encode("utf-8", "surrogatepass"))
        for start in range(max(1, len(found) - phrase_words + 1) if found else 0):
            phrase = tuple(found[start:start + phrase_words])
            owners = held.setdefault(phrase, set())
            size += 1
            if item is not None:
                owners.add(item)
            if size >= pass_words:
                yield _pack(held, phrase_words)
                held, size = {}, 0
    if held:
        yield _pack(held, phrase_words)


def _pack(held: dict[tuple[bytes, ...], set[str]], phrase_words: int) -> Phrases:
    vocabulary = {word: i + 1 for i, word in enumerate(sorted({w for phrase in held for w in phrase}))}
    ids = np.zeros((len(held), phrase_words), np.int64)
    for row, phrase in zip(ids, held):
        row[phrase_words - len(phrase):] = [vocabulary[w] for w in phrase]
    return Phrases(vocabulary, ids, np.array([len(p) for p in held]), [sorted(v) for v in held.values()])


def _search_shard(texts: list[np.ndarray], phrases: Phrases) -> tuple[dict[int, list], dict[int, set[str]]]:
    """Spans [first, last] of covered word positions and matched item ids, by document number."""
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    ids = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int64)
    for start, text in zip(starts, texts):
        ids[start:start + len(text)] = text
    edges = np.diff(np.concatenate([[0], (ids > 0).astype(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    fits = last - first >= phrases.lengths.min()
    if not fits.any():
        return {}, {}
    keep = np.zeros(len(ids) + 1, np.int8)
    keep[first[fits]] = 1
    keep[last[fits] + 1] -= 1  # each run keeps the zero behind it
    place = np.flatnonzero(np.cumsum(keep[:-1]))
    index = FMIndex(ids[place], len(phrases.vocabulary))
    low, high = index.search(phrases.ids)
    count = np.maximum(high - low, 0)
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    at = place[index.locate(rows)]

    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[phrase], -1)
    edges = np.diff(np.concatenate([[0], (np.cumsum(change[:-1]) > 0).astype(np.int8), [0]]))
    spans: dict[int, list] = {}
    for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        document = int(np.searchsorted(starts, a, side="right")) - 1
        spans.setdefault(document, []).append((a - int(starts[document]), b - int(starts[document]) - 1))
    items: dict[int, set[str]] = {}
    pairs = np.unique((np.searchsorted(starts, at, side="right") - 1) * len(count) + phrase)
    for document, p in zip((pairs // len(count)).tolist(), (pairs % len(count)).tolist()):
        items.setdefault(document, set()).update(phrases.items[p])
    return spans, items


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _scan(batches: Iterator[pa.RecordBatch], phrases: Phrases, found_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Fill the ``found`` column of each row, adding to what earlier passes found."""
    get = phrases.vocabulary.get
    waiting: list[pa.RecordBatch] = []
    texts: list[np.ndarray] = []
    known = size = 0

    def close() -> Iterator[pa.RecordBatch]:
        spans, items = _search_shard(texts, phrases)
        document = 0
        for batch in waiting:
            at = batch.schema.get_field_index(_FOUND)
            found = []
            for earlier in batch.column(at).to_pylist():
                mine, owners = spans.get(document, []), items.get(document, set())
                if earlier:
                    mine = _merge(mine + [(s["first"], s["last"]) for s in earlier["spans"]])
                    owners = owners.union(earlier["item_ids"])
                found.append({"n_words": len(texts[document]), "item_ids": sorted(owners),
                              "spans": [{"first": a, "last": b} for a, b in mine]})
                document += 1
            yield batch.set_column(at, _FOUND, pa.array(found, type=found_type))

    for batch in batches:
        waiting.append(batch)
        for text in column_bytes(batch, "text"):
            ids = np.array([get(w, 0) for w in words(text)], np.int32)
            texts.append(ids)
            known += int(np.count_nonzero(ids))
            size += len(text)
        if known >= SHARD_WORDS or size >= SHARD_BYTES:
            yield from close()
            waiting, texts, known, size = [], [], 0, 0
    if waiting:
        yield from close()


def find_phrases(documents: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                 pass_words: int = PASS_WORDS) -> tuple[DataFrame, Column]:
    """``documents`` with one more column, and that column.

    It is a struct of ``n_words``, ``spans`` (merged ranges of word positions that
    benchmark phrases cover) and ``item_ids`` (the items these phrases come from, sorted
    as strings). Null text has no words; an item without id covers words but is not listed.
    """
    text_batches(documents.sparkSession)
    docs = documents.withColumn(_FOUND, F.lit(None).cast(_FOUND_TYPE))
    found_type = pa.struct([
        ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("item_ids", pa.list_(pa.string()))])
    passes = 0
    for phrases in phrase_passes(benchmark, phrase_words, pass_words):
        if passes:  # the earlier pass ends here, so that a task holds the phrases of one pass only
            docs = materialize(docs, "benchmark_pass")
        docs = docs.mapInArrow(partial(_scan, phrases=phrases, found_type=found_type), docs.schema)
        passes += 1
    if not passes:
        none = Phrases({}, np.zeros((1, phrase_words), np.int64), np.array([phrase_words]), [[]])
        docs = docs.mapInArrow(partial(_scan, phrases=none, found_type=found_type), docs.schema)
    return docs, F.col(_FOUND)


def _hit_words(found: Column) -> Column:
    return F.aggregate(found["spans"], F.lit(0).cast("bigint"),
                       lambda total, s: total + s["last"] - s["first"] + F.lit(1))


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """At least one word in ``one_in`` lies in a benchmark phrase."""
    hit = _hit_words(found)
    return (hit > 0) & (one_in * hit >= found["n_words"])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: word counts, items found, verdict and the covered spans."""
    docs, found = find_phrases(documents.select("doc_id", "text"), benchmark)
    return docs.select(
        "doc_id", found["n_words"].alias("n_words"), _hit_words(found).alias("n_hit"),
        F.size(found["item_ids"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["item_ids"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"), found["spans"].alias("spans"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    docs, found = find_phrases(documents, benchmark)
    return docs.where(~is_contaminated(found)).select(*[F.col(f"`{c}`") for c in documents.columns])
