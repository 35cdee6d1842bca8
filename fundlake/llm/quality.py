"""Quality classifier: ordinal regression on graded ratings over hashed text features.

One weight per hashed feature gives every text a position on a single scale, and ordered
thresholds cut the scale into grades: P(grade > k) = sigmoid(position - threshold k). That
yields the expected grade and, for selection, the probability of reaching a wanted grade.

The model is fitted on a bounded sample of rated documents. Scoring covers every document
in place, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.texts import column_bytes, text_batches
from fundlake.operators.relational import BROADCAST_BYTES

#: Rated documents that the fit uses at most; those with the smallest hashed ids are taken.
FIT_DOCUMENTS = 20_000
#: Memory for one id and grade in a broadcast table.
RATING_BYTES = 64
#: A feature of fewer rated documents gets no weight.
FEATURE_DOCUMENTS = 5
FEATURE_BITS = 18
PREFIX_BYTES = 6
EPOCHS = 150
#: A text's features weigh 1 / count ** LENGTH_POWER each, so that a few telling words still count in a long text.
LENGTH_POWER = 0.3
#: Lowest P(top grade) of a document worth keeping.
KEEP_PROBABILITY = 0.6

_TOKEN = re.compile(rb"[a-z\x80-\xff]+|[0-9]+|[^a-z0-9\x80-\xff\s]+")


def features(text: bytes) -> np.ndarray:
    """Hashed features present in a text: words, word beginnings, symbols, and two shares.

    The shares, in steps, are those of symbol tokens and of tokens that repeat the one before.
    """
    tokens = _TOKEN.findall(text.lower())
    present = set(tokens)
    present.update([b"^" + t[:PREFIX_BYTES] for t in present if len(t) > PREFIX_BYTES])
    if tokens:
        symbols = sum(map((b"a").__gt__, tokens))
        repeats = sum(map(bytes.__eq__, tokens, tokens[1:]))
        present.update((b"symbols %d" % (20 * symbols // len(tokens)), b"repeats %d" % (20 * repeats // len(tokens))))
    return np.fromiter(map(crc32, present), np.int64, len(present)) & ((1 << FEATURE_BITS) - 1)


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray
    #: False without any rating. Such a model can't tell good from poor, so every document is kept.
    fitted: bool = True

    def position(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / max(1.0, len(found)) ** LENGTH_POWER

    def above(self, position: float) -> np.ndarray:
        """P(grade > k) for every threshold k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - position, -50, 50)))


def fit(texts: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = EPOCHS,
        shrink: float = 1e-4) -> Model:
    """Maximum likelihood of the cumulative-link model, by Adam on all rows at once."""
    # Held as 32-bit numbers, one per feature and text, since this is the largest thing on Spark's driver.
    sizes = np.array([len(t) for t in texts])
    column = np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int32, copy=False)
    common = (np.bincount(column, minlength=1 << FEATURE_BITS) >= FEATURE_DOCUMENTS)[column]
    row = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[common]
    column = column[common]
    value = np.maximum(sizes, 1.0) ** -LENGTH_POWER
    # Thresholds start at the observed shares and are kept in order by their positive steps.
    share = np.array([(np.sum(grades > k) + 1) / (len(grades) + 2) for k in range(n_grades - 1)])
    start = np.log((1 - share) / share)
    steps = np.log(np.maximum(np.diff(start), 1e-2))
    params = np.concatenate([[start[0]], steps, np.zeros(1 << FEATURE_BITS)])
    mean, spread = np.zeros_like(params), np.zeros_like(params)
    k = n_grades - 1
    for epoch in range(1, epochs + 1):
        thresholds = params[0] + np.concatenate([[0], np.cumsum(np.exp(params[1:k]))])
        position = np.bincount(row, params[k:][column], len(texts)) * value
        edge = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper = 1 / (1 + np.exp(np.clip(position - edge[grades + 1], -50, 50)))  # P(grade <= own)
        lower = 1 / (1 + np.exp(np.clip(position - edge[grades], -50, 50)))      # P(grade < own)
        mass = np.maximum(upper - lower, 1e-12)
        du, dl = upper * (1 - upper) / mass, lower * (1 - lower) / mass
        by_threshold = (np.bincount(grades, -du, n_grades)[:k] + np.bincount(grades, dl, n_grades)[1:]) / len(texts)
        slope = np.empty_like(params)
        slope[0] = by_threshold.sum()
        slope[1:k] = np.exp(params[1:k]) * np.cumsum(by_threshold[::-1])[::-1][1:]
        slope[k:] = np.bincount(column, ((du - dl) * value / len(texts))[row], 1 << FEATURE_BITS) + shrink * params[k:]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        params -= 0.1 * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(spread / (1 - 0.99 ** epoch)) + 1e-8)
    thresholds = params[0] + np.concatenate([[0], np.cumsum(np.exp(params[1:k]))])
    return Model(params[k:].astype(np.float32), thresholds)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [features(t).astype("<i4").tobytes() for t in column_bytes(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], names=["grade", "found"])


def train(documents: DataFrame, ratings: DataFrame, n_grades: int, max_documents: int = FIT_DOCUMENTS) -> Model:
    """Fit on up to ``max_documents`` rated documents, also where many documents share a rated id.

    ``ratings`` holds (doc_id, grade), grades counting from 0 up. Rows with a null or
    unknown grade are left out. Without any rating every grade is equally likely, and all documents are kept.
    """
    text_batches(documents.sparkSession)
    rated = (ratings.where(F.col("grade").between(0, n_grades - 1)).select("doc_id", F.col("grade").cast("int"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_documents))
    if max_documents * RATING_BYTES <= BROADCAST_BYTES:  # texts stay where they are
        rated = F.broadcast(rated)
    rows = (documents.select("doc_id", "text").join(rated, "doc_id").select("grade", "text")
            .mapInArrow(_featurize, "grade int, found binary")
            .orderBy(F.xxhash64("found"), "found", "grade").limit(max_documents).collect())
    if not rows:
        return Model(np.zeros(1 << FEATURE_BITS, np.float32), np.log(np.arange(1, n_grades) / np.arange(n_grades - 1, 0, -1)),
                     fitted=False)
    return fit([np.frombuffer(r.found, "<i4") for r in rows], np.array([r.grade for r in rows]), n_grades)


_SCORES = "_fdl_above"


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        above = [model.above(model.position(features(t))).tolist() for t in column_bytes(batch, "text")]
        at = batch.schema.get_field_index(_SCORES)
        yield batch.set_column(at, _SCORES, pa.array(above, pa.list_(pa.float64())))


def score(documents: DataFrame, model: Model) -> tuple[DataFrame, Column]:
    """``documents`` with one more column, and that column: P(grade > k) for k = 0, 1, ...

    Null and empty texts have no features and get the model's base rates.
    """
    text_batches(documents.sparkSession)
    docs = documents.withColumn(_SCORES, F.lit(None).cast("array<double>"))
    return docs.mapInArrow(partial(_score, model=model), docs.schema), F.col(_SCORES)


def _keep(above: Column, model: Model, keep_probability: float) -> Column:
    return F.element_at(above, -1) >= keep_probability if model.fitted else F.lit(True)


def quality_scores(documents: DataFrame, model: Model, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """(doc_id, expected_grade, top_probability, keep), one row per document."""
    docs, above = score(documents.select("doc_id", "text"), model)
    expected = F.aggregate(above, F.lit(0.0), lambda total, p: total + p)
    return docs.select("doc_id", expected.alias("expected_grade"), F.element_at(above, -1).alias("top_probability"),
                       _keep(above, model, keep_probability).alias("keep"))


def keep_good(documents: DataFrame, model: Model, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """The documents that probably reach the top grade, with all their columns."""
    docs, above = score(documents, model)
    return docs.where(_keep(above, model, keep_probability)).select(*[F.col(f"`{c}`") for c in documents.columns])


def grade_labels(labels: DataFrame) -> DataFrame:
    """Grades from yes/no labels: 0 toxic, 1 poor but harmless, 2 good; null where a label is missing."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("toxic").isNull(), None)
                         .when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
