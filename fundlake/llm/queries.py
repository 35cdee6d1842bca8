"""Jobs ``(spark, data_dir) -> DataFrame`` that apply the text operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import (decontamination, html_text, lexical_search, line_dedup, nearest, quality, sentence_pieces,
                          sharding, simhash, url_filter, whitening)
from fundlake.llm.texts import read_table, tokenizer_file


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occurred before."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text", "lines_removed")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


#: The rules that decide before the learned templates do.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, unwanted) of pages that show a labelled document; the number that ends a page's path is the document's id."""
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"/([0-9]+)(?:\.html)?/?$", 1).try_cast("bigint")
    return (pages.select("page_id", number.alias("doc_id")).join(labels.where("toxic is not null"), "doc_id")
            .select("page_id", (F.col("toxic") == 1).alias("unwanted")))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict. Pages that show toxic documents are unwanted."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, URL_RULES, page_labels(pages, read_table(spark, data_dir, "labels")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    table = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    vectors = nearest.integer_vectors(table, "vector")
    return nearest.top_k(vectors.where("id % 50 = 0"), vectors, k=5)


def quality_model(spark: SparkSession, data_dir: str) -> quality.Model:
    return quality.train(read_table(spark, data_dir, "documents"),
                         quality.grade_labels(read_table(spark, data_dir, "labels")), n_grades=3)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade and whether to keep it."""
    return quality.quality_scores(read_table(spark, data_dir, "documents"), quality_model(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = sentence_pieces.encode(read_table(spark, data_dir, "documents"), model)
    return sentence_pieces.decode(encoded, model).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text, laid out."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def sharded_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's place in contiguous shards of nearly equal bytes. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select("doc_id", sharding.text_size("text").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(sized, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit every benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the four main axes, with variance 1 in each, and how well that holds."""
    table = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("x"))
    found = whitening.whiten(nearest.integer_vectors(table, "x").select("id", F.col("x").cast("array<bigint>")), components=4)
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return (found.rows.select("id", whitening.deviation(F.col("x"), found.fitted, found.sums).alias("deviation"), F.posexplode("whitened"))
            .select(F.col("id").alias("vec_id"), (F.col("pos") + 1).alias("component"), F.lit(found.fitted).cast("bigint").alias("n"),
                    "deviation", F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                    F.lit(found.identity_error).alias("identity_error")))
