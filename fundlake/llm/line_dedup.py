"""Line dedup: remove passages of three or more lines that occurred before.

Every three consecutive lines form a window. A window whose hash occurred earlier, in
an earlier document or higher up in the same one, is a repeat, and its three lines go.
Overlapping windows merge, so a repeated passage of any length goes as a whole while
its first occurrence stays. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Consecutive lines in a window.
WINDOW_LINES = 3


def repeated_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """(doc_id, text_hash, lines): the positions of the lines to remove, for documents that have any.

    Lines that are blank don't count as lines of a window. If they lie inside a repeated
    window, they go with it.
    """
    filled = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
                      lambda x: x["line"] != "")
    # slice() positions count from 1; the last window starts window_lines - 1 before the end.
    parts = [F.slice("lines", F.lit(k + 1), F.size("lines") - F.lit(window_lines - 1)) for k in range(window_lines)]
    windows = (documents.select("doc_id", F.xxhash64("text").alias("text_hash"), filled.alias("lines")).where(F.size("lines") >= window_lines)
               .select("doc_id", "text_hash", F.explode(F.arrays_zip(*[p.alias(f"l{k}") for k, p in enumerate(parts)])).alias("w"))
               .select("doc_id", "text_hash", F.col("w.l0.at").alias("first"), F.col(f"w.l{window_lines - 1}.at").alias("last"),
                       F.xxhash64(*[F.col(f"w.l{k}.line") for k in range(window_lines)]).alias("hash")))
    # Partial aggregation reduces a passage found in many documents before the shuffle.
    repeated = (windows.groupBy("hash").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first")).alias("kept"))
                .where("n > 1").select("hash", "kept"))
    later = windows.join(repeated, "hash").where(F.struct("doc_id", "text_hash", "first") > F.col("kept"))
    return (later.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
            .select("doc_id", "text_hash", F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["first"], s["last"])))).alias("lines")))


def dedup_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, and ``lines_removed``.

    "First" goes by doc_id, then by position. Null and empty texts and texts of fewer lines
    than a window stay as they are. Rows that repeat both doc_id and text are one document and
    are cut alike; rows that only share a doc_id are documents of their own. The column
    ``lines_removed`` replaces one of that name.
    """
    repeats = repeated_lines(documents, window_lines).select(F.col("doc_id").alias("_fdl_doc"), F.col("text_hash").alias("_fdl_hash"),
                                                             F.col("lines").alias("_fdl_cut"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_fdl_cut"))
    text = F.when(F.col("_fdl_cut").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    same = F.col("doc_id").eqNullSafe(F.col("_fdl_doc")) & (F.xxhash64("text") == F.col("_fdl_hash"))
    return (documents.join(repeats, same, "left")
            .withColumns({"text": text, "lines_removed": F.coalesce(F.size("_fdl_cut"), F.lit(0))})
            .drop("_fdl_doc", "_fdl_hash", "_fdl_cut"))
