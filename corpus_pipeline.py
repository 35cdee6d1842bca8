"""The corpus pipeline: from raw documents to token ids, one stored stage after another.

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet and
read again as the next stage's documents. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import decontamination, line_dedup, quality, queries, sentence_pieces, simhash
from fundlake.llm.texts import read_table, tokenizer_file
from fundlake.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic and poor documents."""
    return quality.keep_good(docs, queries.quality_model(spark, data_dir))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of lines that occurred before, and drop documents of which nothing is left."""
    cut = line_dedup.dedup_lines(docs)
    return cut.where("lines_removed = 0 or trim(text) != ''").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.keep_representatives(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, token_ids) of what is left."""
    return sentence_pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's stored result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
