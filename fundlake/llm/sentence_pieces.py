"""SentencePiece encoding and decoding, with giant documents encoded in parallel.

The ids are those of SentencePiece itself for a byte-pair model. Such an encoding is the
one way to cut a text into pieces where every two neighbours would also stay apart on
their own. So a document can be cut anywhere, even inside a word. The state at a cut is
the piece that reaches it. A chunk's transfer matrix tells which states at its end follow
from which at its start. Matrices of neighbouring chunks combine by a max-plus product,
which is associative; that fixes the state at every cut, and then each chunk finds its
own pieces independently.

Words are encoded once per task and remembered. Documents of one chunk never leave the
task that reads them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fundlake.llm.texts import batches_of, text_batches
from fundlake.session import materialize

#: Characters in a chunk. A longer document is spread over several tasks.
CHUNK_CHARS = 65_536
#: Words that a task remembers.
_KNOWN_WORDS = 500_000

#: Spaces with the word behind them. No piece goes from a letter to a space, so words are independent.
_WORD = re.compile(r" +[^ ]*|[^ ]+")

State = tuple[int, int]  # characters of the piece before the cut, and behind it
Matrix = dict[tuple[State, State], float]
_START: State = (0, 0)


class Encoder:
    """Encodes stretches of text by a byte-pair model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if any("▁" in p.piece.lstrip("▁") for p in proto.pieces):
            raise ValueError("the model has pieces that span words")
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        proto.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.pieces = {p.piece.replace("▁", " ") for p in proto.pieces if p.type == p.NORMAL}
        self.longest = max(map(len, self.pieces), default=1)
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers
        self.apart: dict[tuple[str, str], bool] = {}

    def encode_packed(self, text: str) -> bytes:
        """Ids, as 32-bit numbers, of a text that begins and ends at word boundaries."""
        words = _WORD.findall(text)
        new = list(set(words).difference(self.words))
        if len(self.words) + len(new) > _KNOWN_WORDS:
            self.words, new = {}, list(set(words))
        self.words.update((w, array("i", ids).tobytes()) for w, ids in zip(new, self.library.encode(new, num_threads=1)))
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return array("i", self.encode_packed(text)).tolist()

    def _stay_apart(self, left: str, right: str) -> bool:
        key = left, right
        if key not in self.apart:
            if len(self.apart) > _KNOWN_WORDS:
                self.apart = {}
            self.apart[key] = self.library.encode(left + right) == self.library.encode(left) + self.library.encode(right)
        return self.apart[key]

    def _pieces_from(self, text: str, at: int) -> Iterator[int]:
        """Ends of the pieces that start at ``at``; one character always counts as a piece."""
        yield at + 1
        for end in range(at + 2, min(at + self.longest, len(text)) + 1):
            if text[at:end] in self.pieces:
                yield end

    def entries(self, text: str, cut: int) -> list[State]:
        """Every state that the text around a cut allows."""
        return [(cut - at, end - cut) for at in range(max(0, cut - self.longest), cut)
                for end in self._pieces_from(text, at) if end >= cut]

    def paths(self, text: str, first: int, cut: int, entry: State) -> dict[State, list[int]]:
        """Ids behind ``entry`` up to and including the piece that reaches ``cut``, for each such piece.

        ``first`` is the cut that ``entry`` belongs to.
        """
        begin = first + entry[1]
        if begin >= cut > first:  # the entering piece spans the whole chunk
            return {(cut - first + entry[0], begin - cut): []}
        last = text[first - entry[0]:begin]
        ids: list[int] = []
        # paths by position, then by last piece: the position and piece before it
        back: dict[int, dict[str, tuple[int, str] | None]] = {begin: {last: None}}
        ends: dict[State, tuple[int, str]] = {}
        at = begin
        while at < cut:
            here = back.get(at)
            if here and (at == 0 or (text[at] == " " != text[at - 1])):
                # A word begins, so what came before doesn't matter: skip to the word that meets the cut.
                word = max(at, text.rfind(" ", at, cut))
                while word > at and text[word - 1] == " ":
                    word -= 1
                before = self._trace(back, at, next(iter(here)))
                ids += before + self.encode(text[at:word])
                at, here = word, {"": None}
                back = {at: here}
            for end in self._pieces_from(text, at) if here else ():
                piece = text[at:end]
                known = next((p for p in here if not p or self._stay_apart(p, piece)), None)
                if known is not None:
                    if end >= cut:
                        ends[(cut - at, end - cut)] = (at, known)
                    else:
                        back.setdefault(end, {})[piece] = (at, known)
            at += 1
        return {state: ids + self._trace(back, at, piece) + self.library.encode(text[cut - state[0]:cut + state[1]])
                for state, (at, piece) in ends.items()}

    def _trace(self, back: dict, at: int, piece: str) -> list[int]:
        found = []
        while (step := back[at][piece]) is not None:
            found.append(self.library.encode(piece))
            at, piece = step
        return [i for ids in reversed(found) for i in ids]


def combine(left: Matrix, right: Matrix) -> Matrix:
    """Max-plus product of two transfer matrices; pairs without an entry are impossible."""
    after: dict[State, list[tuple[State, float]]] = {}
    for (a, b), value in right.items():
        after.setdefault(a, []).append((b, value))
    product: Matrix = {}
    for (a, b), value in left.items():
        for c, more in after.get(b, ()):
            product[a, c] = max(product.get((a, c), float("-inf")), value + more)
    return product


def states(matrices: list[Matrix]) -> list[State]:
    """The state at every chunk's end on the best path through all chunks."""
    sums = list(accumulate(matrices, combine))
    path = [max(sums[-1], key=sums[-1].get)[1]]
    for total, matrix in zip(sums[-2::-1], matrices[:0:-1]):
        path.append(max((value + matrix[b, path[-1]], b) for (_, b), value in total.items() if (b, path[-1]) in matrix)[1])
    return path[::-1]


def cut_text(text: str, size: int, margin: int) -> list[tuple[int, str, int, int]]:
    """Chunks as (number, text with margins, start, end), the last two within that text."""
    return [(k, text[max(0, at - margin):at + size + margin], min(at, margin),
             min(at, margin) + min(size, len(text) - at)) for k, at in enumerate(range(0, len(text), size))]


def _encode_short(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for batch in batches:
        packed = [encoder.encode_packed(encoder.prefix + t) if t else b"" for t in batch.column("text").to_pylist()]
        offsets = pa.array([0, *accumulate(len(ids) // 4 for ids in packed)], pa.int32())
        ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(packed), np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids],
                                         names=["doc_id", "token_ids"])


_CHUNK = "document bigint, chunk int, text string, first int, last int"


def _chunks(batches: Iterator[pa.RecordBatch], model: bytes, size: int) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    schema = pa.schema([("document", pa.int64()), ("chunk", pa.int32()), ("text", pa.string()), ("first", pa.int32()),
                        ("last", pa.int32())])
    rows = ((document, *chunk) for batch in batches
            for document, text in zip(batch.column("document").to_pylist(), batch.column("text").to_pylist())
            for chunk in cut_text(encoder.prefix + text.replace("▁", " "), size, encoder.longest))
    yield from batches_of(rows, schema, 16)


def _transfers(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    kind = pa.list_(pa.list_(pa.int32()))
    for batch in batches:
        found = []
        for row in batch.select(["text", "first", "last"]).to_pylist():
            text, first, last = row["text"], row["first"], row["last"]
            entries = encoder.entries(text, first) if first else [_START]
            found.append([[*entry, *end, len(ids)] for entry in entries
                          for end, ids in encoder.paths(text, first, last, entry).items()])
        yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("chunk"), pa.array(found, kind)],
                                         names=["document", "chunk", "transfer"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: the state at the start and the end of every chunk. Fewer pieces score higher."""
    schema = pa.schema([("document", pa.int64()), ("chunk", pa.int32()), ("route", pa.list_(pa.int32()))])

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                matrices = [{((a, b), (c, d)): -float(n) for a, b, c, d, n in chunk["transfer"]} for chunk in row["chunks"]]
                ends = states(matrices)
                for k, (entry, end) in enumerate(zip([_START, *ends], ends)):
                    yield row["document"], k, [*entry, *end]

    yield from batches_of(rows(), schema)


def _backtrace(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for batch in batches:
        ids = [encoder.paths(r["text"], r["first"], r["last"], tuple(r["route"][:2]))[tuple(r["route"][2:])]
               for r in batch.select(["text", "first", "last", "route"]).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("document"), batch.column("chunk"),
                                          pa.array(ids, pa.list_(pa.int32()))], names=["document", "chunk", "ids"])


def _encode_long(documents: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    numbered = materialize(documents.withColumn("document", F.monotonically_increasing_id()), "long_documents")
    chunks = materialize(numbered.select("document", "text").mapInArrow(
        partial(_chunks, model=model, size=chunk_chars), _CHUNK).repartition("document", "chunk"), "text_chunks")
    transfers = chunks.mapInArrow(partial(_transfers, model=model), "document bigint, chunk int, transfer array<array<int>>")
    routes = (transfers.groupBy("document").agg(F.sort_array(F.collect_list(F.struct("chunk", "transfer"))).alias("chunks"))
              .mapInArrow(_choose, "document bigint, chunk int, route array<int>"))
    ids = (chunks.join(routes, ["document", "chunk"])
           .mapInArrow(partial(_backtrace, model=model), "document bigint, chunk int, ids array<int>")
           .groupBy("document").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts")))
    return numbered.select("document", "doc_id").join(ids, "document").select(
        "doc_id", F.flatten("parts.ids").alias("token_ids"))


def encode(documents: DataFrame, model_file: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """(doc_id, token_ids), one row per document; null and empty texts have no ids.

    The ids equal those of SentencePiece. As there, U+2581 in a text reads as a space.
    """
    text_batches(documents.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    docs = documents.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    short = docs.where(~is_long).mapInArrow(partial(_encode_short, model=model), f"doc_id {kind}, token_ids array<int>")
    return short.unionByName(_encode_long(docs.where(is_long), model, chunk_chars))


class Decoder:
    """Turns ids into the texts that SentencePiece gives for them, by the bytes of a model file.

    A piece stands for the same text everywhere, except that it may lose a space at the start of a document.
    So texts are joined from a table of pieces. The library itself decodes where that doesn't hold: control
    pieces, bytes that form no character, and models with more rules for the finished text.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.library = SentencePieceProcessor(model_proto=model)
        self.by_library = proto.normalizer_spec.remove_extra_whitespaces or bool(proto.denormalizer_spec.precompiled_charsmap)
        kinds = [p.type for p in proto.pieces]
        self.control = pa.array([kind == proto.SentencePiece.CONTROL for kind in kinds])
        unknown = self.library.unk_id()
        before = len(self.library.decode([unknown]))
        first = self.library.decode([[i] for i in range(len(kinds))], num_threads=1)
        later = [text[before:] for text in self.library.decode([[unknown, i] for i in range(len(kinds))], num_threads=1)]
        single = {i: bytes([int(p.piece[1:-1], 16)]) for i, p in enumerate(proto.pieces) if p.type == p.BYTE}
        #: What each piece stands for within a document, then the same for the start of one.
        self.texts = pa.array([single.get(i, text.encode()) for half in (later, first) for i, text in enumerate(half)], pa.binary())

    def decode(self, documents: pa.ListArray) -> pa.Array:
        """One text for each list of ids."""
        ids = documents.flatten()
        if not self.by_library and not pc.any(self.control.take(ids)).as_py():
            offsets = documents.offsets.to_numpy() - documents.offsets[0].as_py()
            places = ids.to_numpy().copy()
            places[offsets[:-1][np.diff(offsets) > 0]] += len(self.control)
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.texts.take(pa.array(places)))
            try:
                return pc.binary_join(pieces, b"").cast(pa.string())
            except pa.ArrowInvalid:  # bytes that form no character
                pass
        return pa.array(self.library.decode(documents.to_pylist(), num_threads=1), pa.string())


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    decoder = Decoder(model)
    for batch in batches:
        yield batch.append_column("text", decoder.decode(batch.column("token_ids")))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, token_ids) with the ``text`` that the ids stand for; no ids give an empty text."""
    text_batches(encoded.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()
    rows = encoded.select("doc_id", F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_decode, model=model), f"doc_id {kind}, token_ids array<int>, text string")
