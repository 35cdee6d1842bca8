"""SimHash near-duplicates, found by meet-in-the-middle ball hashing.

Two fingerprints within an even distance 2h share a value that lies within h flipped
bits of both. So every distinct fingerprint emits all values within h bits of it, and
fingerprints that emitted the same value are compared. An odd radius has one bit left
over. It is absorbed by three views of the fingerprint, each of which leaves out one
third of the bits: the third with most differing bits has at least one of them, and in
the view without it the rest lies within the even radius.

Equal fingerprints are one from the start, so groups of exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundlake.llm.components import connected_components
from fundlake.llm.texts import column_bytes, text_batches
from fundlake.session import materialize, shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
_CHUNK = 65_536
_ROW = "_fdl_row"


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in more than half of the shingles' XXH64 values.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of
    fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - width].tolist()]
    stops = (ends[width - 1:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED)
                           for a, b in zip(starts[at:at + _CHUNK], stops[at:at + _CHUNK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array([fingerprint(t, shingle_words) for t in column_bytes(batch, "text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint); the 64 bits are held in a signed long."""
    text_batches(documents.sparkSession)
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(partial(_fingerprints, shingle_words=shingle_words), f"doc_id {kind}, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _views(max_distance: int) -> list[list[int]]:
    """Bit positions kept by each view."""
    if max_distance % 2 == 0:
        return [list(range(64))]
    return [[b for b in range(64) if not low <= b < high] for low, high in ((0, 21), (21, 42), (42, 64))]


def _ball(kept: list[int], radius: int) -> Column:
    """All values within ``radius`` flipped bits of the fingerprint's ``kept`` bits."""
    seen = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in kept))))
    flips = [sum(1 << b for b in bits) for size in range(radius + 1) for bits in combinations(kept, size)]
    return F.transform(F.array(*[F.lit(_signed(flip)) for flip in flips]), lambda flip: seen.bitwiseXOR(flip))


def near_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_distance`` bits."""
    balls = [_ball(kept, max_distance // 2) for kept in _views(max_distance)]
    # Each row becomes over a hundred, so small partitions must not be merged before that. Spark would
    # leave out a second shuffle by fingerprint, so rows are dealt in turn.
    spread = distinct.repartition(shuffle_partitions(distinct.sparkSession))
    variants = spread.select("fingerprint", F.explode(F.concat(*balls)).alias("variant"))
    # Nearly all values are emitted by one fingerprint only and are dropped where they were shuffled to.
    same = Window.partitionBy("variant")
    shared = materialize(
        variants.withColumn("low", F.min("fingerprint").over(same)).withColumn("high", F.max("fingerprint").over(same))
        .where("low < high").select("variant", "fingerprint"), "shared_variants")
    a, b = shared.alias("a"), shared.alias("b")
    return a.join(b, (F.col("a.variant") == F.col("b.variant")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance)
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest doc_id that links of
    at most ``max_distance`` bits reach. Null, empty and blank texts have fingerprint 0 and
    link like any other. Documents with equal doc_id keep a row each.
    """
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = connected_components(near_pairs(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, with all its columns.

    Ids may be null or repeat: every group keeps exactly one row, one without an id only if no other has any.
    """
    # The row numbers are stored, since they could differ the next time that the documents are read.
    rows = materialize(documents.withColumn(_ROW, F.monotonically_increasing_id()), "numbered_documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _ROW)
    groups = near_duplicates(rows.select(key.alias("doc_id"), "text"), shingle_words, max_distance)
    first = groups.where(f"doc_id.{_ROW} = component_id.{_ROW}").select(f"doc_id.{_ROW}")
    return rows.join(first, _ROW, "left_semi").drop(_ROW)
