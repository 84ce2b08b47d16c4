"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a word budget. As many whole passes over the source as fit
the budget come first; the rest is filled with documents in the order of
exponential keys divided by a quality weight (Efraimidis and Spirakis), so
better documents tend to come earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.tables import WORD, read_table, stored, with_columns_replaced

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
MAX_QUALITY_WEIGHT = 4.0
DOCUMENTS_PER_SLICE = 1000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, words: Column) -> Column:
    """4 for texts whose words are as long as those of prose (3 to 9 characters
    on average, spaces excluded), falling to 1 as they get shorter or longer."""
    mean = F.length(text) / F.greatest(words, F.lit(1)) - 1
    off = F.greatest(3 - mean, mean - 9, F.lit(0.0))
    return F.coalesce(F.greatest(F.lit(1.0), MAX_QUALITY_WEIGHT - off), F.lit(1.0))


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_repeats`` times its size.

    ``sources`` has one row per source (source, source_size). Weights repeat
    over the sources in code-point order, null last. What a full source cannot
    take is shared among the others by weight. The windows below see one row
    per source, not documents.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limited = sources.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
        F.sum("source_size").over(everything).alias("total"),
    )
    # Sources fill up in the order of most / weight; each is tested against the
    # level that remains once all before it are full.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = limited.withColumn("full", F.col("most") * shares <= rest * F.col("weight"))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return full.select(
        "source",
        "source_size",
        F.when(F.col("full"), F.col("most"))
        .otherwise(F.least(F.col("most"), left * F.col("weight") / open_weight))
        .alias("target"),
    )


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Take documents in key order while they fit the room left, then one more if that comes nearer."""
    group = group.sort_values(["key", "size"], kind="stable").reset_index(drop=True)
    room = float(group["room"].iloc[0])
    taken = []
    for size in group["size"]:
        taken.append(0 < size <= room)
        room -= size if taken[-1] else 0
    left = [(s, i) for i, s in enumerate(group["size"]) if s > 0 and not taken[i]]
    if left and min(left)[0] - room < room:
        taken[min(left)[1]] = True
    return group.assign(extra=taken)


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """Add size, source_size, target and taken (words the mix takes, repeats counted).

    ``docs`` needs doc_id and source; other columns pass through, and ones
    named like an added column are replaced. A null source is a source of its
    own. ``quality`` is clipped to 1..4. Documents of no words are never taken.
    Repeated rows are separate documents. An empty table gives an empty result.

    Only the slice of a source in which its budget ends is sorted; slices hold
    about a thousand documents however large the source is.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), size), 11) + 0.5) / float(1 << 53)
    weight = F.greatest(F.lit(1.0), F.least(F.lit(MAX_QUALITY_WEIGHT), quality))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("source"),
        size.cast("long").alias("size"),
        (-F.log(unit) / weight).alias("key"),
    )
    sources = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = stored(sources, "mixing-sources")
    goals = (
        source_targets(sources.drop("documents"), weights, max_repeats)
        .join(sources.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s")))
        .select(
            F.col("source").alias("s"),
            "source_size",
            "target",
            F.ceil(F.col("documents") / DOCUMENTS_PER_SLICE).alias("slices"),
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
        )
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    goals = stored(goals, "mixing-goals")
    # 1 - exp(-key) spreads documents over equal slices to within the largest quality weight.
    sliced = keyed.join(goals, F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * F.col("slices"))
    )
    running = Window.partitionBy("s").orderBy("slice")
    ends = (
        sliced.groupBy("s", "slice", "rest")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn("upto", F.sum("slice_size").over(running))
        .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("slice_size") <= F.col("rest")))
        .groupBy(F.col("s").alias("e"))
        .agg(F.min(F.struct("slice", (F.col("rest") - F.col("upto") + F.col("slice_size")).alias("room"))).alias("end"))
    )
    placed = sliced.join(stored(ends, "mixing-ends"), F.col("s").eqNullSafe(F.col("e")), "left").select(
        "doc", "source", "size", "key", "source_size", "target", "passes", F.col("end.room").alias("room"),
        F.coalesce(F.col("slice") < F.col("end.slice"), F.lit(False)).alias("extra"),
        F.coalesce(F.col("slice") == F.col("end.slice"), F.lit(False)).alias("last"),
    )
    # Only sizes go to the fill, not the documents; rows that share a key are taken together.
    last = placed.where("last")
    units = last.groupBy("source", "key", "room").agg(F.sum("size").alias("size"))
    chosen = units.groupBy("source").applyInPandas(_fill, "source string, key double, room double, size long, extra boolean")
    chosen = stored(chosen.where("extra").select(F.col("source").alias("s"), F.col("key").alias("k")), "mixing-chosen")
    filled = last.join(chosen, F.col("source").eqNullSafe(F.col("s")) & (F.col("key") == F.col("k")), "left").withColumn(
        "extra", F.col("k").isNotNull()
    ).drop("s", "k")
    taken = F.col("size") * (F.col("passes") + F.col("extra").cast("long"))
    return with_columns_replaced(
        placed.where("not last").unionByName(filled),
        docs.columns,
        {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "taken": taken},
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into the training mix?"""
    words = word_count(F.col("text"))
    sized = read_table(spark, folder, "documents").select("doc_id", "source", "text", words.alias("words"))
    sized = stored(
        sized.select("doc_id", "source", "words", prose_weight(F.col("text"), F.col("words")).alias("quality")),
        "mixing-sizes",
    )
    return mix_sources(sized, F.col("words"), F.col("quality")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
