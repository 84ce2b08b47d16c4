"""Remove passages of lines that an earlier document, or an earlier place, already has.

Three consecutive lines form a window, and windows overlap. Of all places
where a window occurs, the first stays; the lines of the others go. A longer
repeated passage is covered by overlapping windows and so goes as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, stored, with_columns_replaced

LINES_PER_WINDOW = 3


def _windows(text: Column, length: int) -> Column:
    """(line, key, key2) of every window of ``length`` lines that has more than blanks.

    The keys are independent hashes, 96 bits together, so that unequal windows
    do not meet even among trillions.
    """

    def of(lines: Column) -> Column:
        starts = F.when(F.size(lines) >= length, F.sequence(F.lit(0), F.size(lines) - length))
        some = F.filter(starts, lambda i: F.exists(F.slice(lines, i + 1, length), lambda line: line["filled"]))

        def window(i: Column) -> Column:
            inside = F.slice(lines, i + 1, length)
            return F.struct(i.alias("line"), F.xxhash64(inside["key"]).alias("key"), F.hash(inside["key2"]).alias("key2"))

        return F.transform(some, window)

    hashes = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(F.xxhash64(line).alias("key"), F.hash(line).alias("key2"), line.rlike(r"[^\x20\x09-\x0D]").alias("filled")),
    )
    # Within the outer transform the lines are hashed once, not again for each window.
    return F.flatten(F.transform(F.array(hashes), of))


def remove_repeated_lines(docs: DataFrame, length: int = LINES_PER_WINDOW) -> DataFrame:
    """``docs`` with repeated lines cut from text, plus lines and lines_removed.

    Documents are ordered by doc_id, null first, then by a hash of the text.
    Rows that agree in doc_id and text count as one document and keep the same
    lines. Null and empty texts, and texts of fewer than ``length`` lines, stay
    as they are; windows of blank lines are no repeats. Other columns pass
    through; ones named like an added column are replaced.
    """
    lines = F.split("text", "\n")
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("doc_id"),
        F.xxhash64("text").alias("hash"),
        F.col("text"),
    )
    places = packed.select("doc_id", "hash", F.explode(_windows(F.col("text"), length)).alias("w")).select(
        F.struct("doc_id", "hash", "w.line").alias("place"), "w.key", "w.key2"
    )
    repeated = (
        places.groupBy("key", "key2")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first <> last or not (first <=> last)")
    )
    later = places.join(stored(repeated, "line-windows"), ["key", "key2"]).where(~F.col("place").eqNullSafe(F.col("first")))
    covered = (
        later.groupBy(F.col("place.doc_id").alias("d"), F.col("place.hash").alias("h"))
        .agg(F.collect_set("place.line").alias("starts"))
        .withColumn("covered", F.flatten(F.transform("starts", lambda i: F.sequence(i, i + (length - 1)))))
        .drop("starts")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("covered"))

    def keep(lines: Column) -> Column:
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # Both sides grow with the corpus, so the plan is the same at every size.
    marked = packed.join(
        stored(covered, "line-places").hint("merge"), packed.doc_id.eqNullSafe(F.col("d")) & (packed.hash == F.col("h")), "left"
    )
    total = F.coalesce(F.size(lines), F.lit(0))
    return with_columns_replaced(
        marked,
        docs.columns,
        {
            "text": F.when(F.col("covered").isNull(), F.col("text")).otherwise(
                F.transform(F.array(lines), keep)[0]
            ),
            "lines": F.when(F.col("text").isNull(), 0).otherwise(total),
            "lines_removed": F.coalesce(total - F.size(kept), F.lit(0)),
        },
    )


def dedupe_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without passages that others already have?"""
    return remove_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
