"""Token counts that follow edits without encoding a whole document again.

A document's text is cut into segments at places where no token can reach across: before a
space that follows a letter or digit. Over the segments' character and token counts lies a
tree of sums. An edit finds its segments by walking down the tree; only these are encoded
again, with a neighbour where the edit changed the border between them, and the sums above
them are updated.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from fundlake.llm.texts import text_batches

#: Characters after which a segment ends at the next border.
SEGMENT_CHARS = 1024
#: How the byte-level vocabularies split text before encoding.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BORDER = re.compile(r"(?<=[A-Za-z0-9À-ɏ])(?= )")

Edit = tuple[int, int, str]  # first character, the one behind the last, replacement


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> Encoding:
    rows = map(bytes.split, ranks.splitlines())
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks={b64decode(a): int(b) for a, b in rows}, special_tokens={})


class Counter:
    def __init__(self, ranks: bytes):
        self.encode = _encoding(ranks).encode_ordinary
        self.encoded_chars = 0

    def count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encode(text))


class Tree:
    """Character and token sums in heap order: node i has the children 2i and 2i + 1; node 1 is the root."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, counter: Counter, segment_chars: int = SEGMENT_CHARS) -> Tree:
        segments, at = [], 0
        while at < len(text):
            border = _BORDER.search(text, min(at + segment_chars, len(text)))
            end = border.start() if border else len(text)
            segments.append(text[at:end])
            at = end
        leaves = 1 << max(0, len(segments) - 1).bit_length()
        tree = cls([0] * (2 * leaves), [0] * (2 * leaves))
        for i, segment in enumerate(segments):
            tree.chars[leaves + i], tree.tokens[leaves + i] = len(segment), counter.count(segment)
        for i in range(leaves - 1, 0, -1):
            tree._add(i)
        return tree

    def _add(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and where that segment starts."""
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if at - start >= self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.leaves, start

    def set(self, leaf: int, chars: int, tokens: int) -> None:
        i = self.leaves + leaf
        self.chars[i], self.tokens[i] = chars, tokens
        while i > 1:
            i //= 2
            self._add(i)

    def edit(self, text: str, edit: Edit, counter: Counter) -> str:
        """Apply one edit to the tree and to ``text``, which is returned."""
        first, last, new = edit
        first = min(max(first, 0), len(text))
        last = min(max(last, first), len(text))
        edited = text[:first] + new + text[last:]
        low, start = self.find(first)
        high, high_start = self.find(max(first, last - 1))
        stop = high_start + self.chars[self.leaves + high] + len(edited) - len(text)
        # A border next to the edit may be gone; then the neighbour is encoded too.
        while start > 0 and not (start < len(edited) and _BORDER.match(edited, start)):
            low, start = self.find(start - 1)
        while stop < len(edited) and not _BORDER.match(edited, stop):
            high, high_start = self.find(stop - len(edited) + len(text))
            stop = high_start + self.chars[self.leaves + high] + len(edited) - len(text)
        for leaf in range(low + 1, high + 1):
            if self.chars[self.leaves + leaf]:
                self.set(leaf, 0, 0)
        self.set(low, stop - start, counter.count(edited[start:stop]))
        return edited


_TREE = "struct<chars:array<int>,tokens:array<int>>"
_TREE_TYPE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def _build(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    counter = Counter(ranks)
    for batch in batches:
        trees = [Tree.build(t or "", counter) for t in batch.column("text").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("tree"), "tree", pa.array(
            [{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE_TYPE))


def build_trees(documents: DataFrame, rank_file: str) -> DataFrame:
    """``documents`` with the column ``tree`` (replaced if there is one); null texts count as empty."""
    text_batches(documents.sparkSession)
    with open(rank_file, "rb") as file:
        ranks = file.read()
    docs = documents.withColumn("tree", F.lit(None).cast(_TREE))
    return docs.mapInArrow(partial(_build, ranks=ranks), docs.schema)


def _edit(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    counter = Counter(ranks)
    for batch in batches:
        texts, trees, encoded = [], [], []
        for row in batch.select(["text", "tree", "edits"]).to_pylist():
            counter.encoded_chars = 0
            text, tree = row["text"] or "", Tree(row["tree"]["chars"], row["tree"]["tokens"])
            # From the end of the text on, so that earlier positions stay valid.
            for e in sorted((e for e in row["edits"] or () if e and None not in (e["first"], e["last"])),
                            key=lambda e: (e["first"], e["last"]), reverse=True):
                text = tree.edit(text, (e["first"], e["last"], e["new"] or ""), counter)
            texts.append(text if row["text"] is not None or text else None)
            trees.append({"chars": tree.chars, "tokens": tree.tokens})
            encoded.append(counter.encoded_chars)
        for name, column in (("text", pa.array(texts, pa.string())), ("tree", pa.array(trees, _TREE_TYPE)),
                             ("encoded_chars", pa.array(encoded, pa.int64()))):
            batch = batch.set_column(batch.schema.get_field_index(name), name, column)
        yield batch


def apply_edits(documents: DataFrame, rank_file: str) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and ``tree``; ``encoded_chars`` says how much was encoded for it.

    ``edits`` is an array of (first, last, new): characters first to last - 1 of the old text
    become ``new``. The edits of a document must not overlap. Null edits change nothing, and
    positions behind the end count as the end.
    """
    text_batches(documents.sparkSession)
    with open(rank_file, "rb") as file:
        ranks = file.read()
    docs = documents.withColumn("encoded_chars", F.lit(None).cast("bigint"))
    return docs.mapInArrow(partial(_edit, ranks=ranks), docs.schema)


def token_changes(documents: DataFrame, rank_file: str) -> DataFrame:
    """(doc_id, tokens_before, tokens_after, chars, encoded_chars) for documents with a column ``edits``."""
    trees = build_trees(documents.select("doc_id", "text", "edits"), rank_file)
    before = trees.withColumn("tokens_before", F.get("tree.tokens", F.lit(1)).cast("bigint"))
    return apply_edits(before, rank_file).select(
        "doc_id", "tokens_before", F.get("tree.tokens", F.lit(1)).cast("bigint").alias("tokens_after"),
        F.get("tree.chars", F.lit(1)).cast("bigint").alias("chars"), "encoded_chars")
