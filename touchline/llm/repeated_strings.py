"""Cut every byte that lies in a long string occurring more than once.

Comparing all strings of 400 bytes would mean a row for every byte. Instead,
of all 250-byte strings within such a window the one with the least hash is
the window's anchor. Equal windows have equal anchors, and consecutive windows
mostly share theirs, so a run of windows with one anchor is the unit of
comparison:

1. A run whose anchor occurs once holds no repeated window.
2. A run that occurs again as a whole holds repeated windows only.
3. For the few others, at the edges of repeated passages, each window is
   compared by itself.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, send_few_texts, stored, with_columns_replaced

LENGTH = 400
ANCHOR = 250
PIECE = 1 << 20  # windows of a text looked at together
DOCUMENT_GROUPS = 1 << 20

BASE, SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
PLACE_BITS = np.uint64(PIECE * 2 - 1)


def string_hashes(length: int) -> Callable[[np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """For pieces of up to PIECE + ``length`` bytes: a function that hashes the strings between given places."""

    def powers(base: int) -> np.ndarray:
        steps = np.full(PIECE + length, np.uint64(base))
        steps[0] = 1
        return np.multiply.accumulate(steps)

    up, down = powers(BASE), powers(pow(BASE, -1, 1 << 64))
    values = (np.arange(1, 257, dtype=np.uint64) * np.uint64(SPREAD)) ^ np.uint64(BASE >> 7)

    def prepare(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=sums[1:])
        return lambda starts, ends: (sums[ends] - sums[starts]) * down[starts]

    return prepare


def pieces(text: str, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, bytes) of parts that hold every window of ``length`` bytes once."""
    data = np.frombuffer(text.encode(), np.uint8)
    for at in range(0, len(data) - length + 1, PIECE):
        yield at, data[at : at + PIECE + length - 1]


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    padded = np.full(-(-len(values) // width) * width, ~np.uint64(0))
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def find_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Runs of windows with one anchor: doc, start, windows, and hashes of the anchor and of the run's bytes."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prepare = string_hashes(length)
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc"], batch["text"]):
                for offset, data in pieces(text, length):
                    hashed = prepare(data)
                    places = np.arange(len(data) - anchor + 1)
                    anchors = hashed(places, places + anchor)
                    ranked = (anchors * np.uint64(SPREAD)) & ~PLACE_BITS | places.astype(np.uint64)
                    chosen = (least_within(ranked, length - anchor + 1) & PLACE_BITS).astype(np.int64)
                    starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
                    ends = np.r_[starts[1:], len(chosen)]
                    found.append((np.full(len(starts), doc), starts + offset, ends - starts,
                                  anchors[chosen[starts]].view(np.int64), hashed(starts, ends - 1 + length).view(np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(("doc", "start", "windows", "anchor", "run"), map(np.concatenate, zip(*found)))))

    return docs.mapInPandas(runs, "doc long, start int, windows int, anchor long, run long")


def find_windows(docs: DataFrame, length: int) -> DataFrame:
    """The hash and place of each window of the runs listed in ``docs`` (doc, text, runs)."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prepare = string_hashes(length)
        for batch in batches:
            for doc, text, runs in zip(batch["doc"], batch["text"], batch["runs"]):
                listed = np.array([(r["start"], r["windows"], r["open"]) for r in runs], np.int64)
                for offset, data in pieces(text, length):
                    here = listed[(listed[:, 0] >= offset) & (listed[:, 0] < offset + PIECE)]
                    if len(here):
                        starts = np.concatenate([np.arange(s, s + n) for s, n, _ in here])
                        hashed = prepare(data)(starts - offset, starts - offset + length)
                        yield pd.DataFrame({"doc": doc, "start": starts, "window": hashed.view(np.int64), "open": np.repeat(here[:, 2] > 0, here[:, 1])})

    return docs.mapInPandas(windows, "doc long, start int, window long, open boolean")


def _touched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents that may occur in ``found`` (left_semi), or those that cannot (left_anti).

    Documents fall into about a million groups by their key; the list of
    groups is bounded and can go to every task, which spares the texts of all
    other groups a shuffle.
    """
    group = F.pmod(F.col("doc"), F.lit(DOCUMENT_GROUPS))
    return docs.withColumn("group", group).join(F.broadcast(found.select(group.alias("group")).distinct()), "group", how).drop("group")


def repeated_spans(texts: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """doc and spans, an array of (start, end) in bytes, of documents with repeated windows.

    ``texts`` has doc, a 64-bit key, and text, not null.
    """
    send_few_texts(texts.sparkSession)
    long_ones = texts.where(F.octet_length("text") >= length)
    runs = find_runs(long_ones, length, anchor)
    # Stored, so that a join can split an anchor that very many documents have.
    again = stored(runs.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    runs = stored(runs.join(again.hint("merge"), "anchor"), "repeated-anchors")
    place = F.struct("doc", "start", "windows")
    distinct = stored(
        runs.groupBy("anchor", "run").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place")), "repeated-runs"
    )
    whole = runs.join(distinct.where("copies > 1").select("anchor", "run"), ["anchor", "run"]).select(
        "doc", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")
    )
    # One copy of each run stands for all when single windows are compared.
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    unsure = stored(
        distinct.join(several, "anchor")
        .groupBy("place.doc")
        .agg(F.collect_list(F.struct("place.start", "place.windows", (F.col("copies") == 1).alias("open"))).alias("runs")),
        "repeated-edges",
    )
    windows = find_windows(_touched(long_ones, unsure, "left_semi").join(unsure.hint("merge"), "doc"), length)
    windows = stored(windows, "repeated-windows")
    twice = stored(windows.groupBy("window").count().where("count > 1").select("window"), "windows")
    single = windows.where("open").join(twice.hint("merge"), "window").select("doc", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(single).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def cut(text: str, spans: Iterable[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The bytes outside the spans, how many lay inside, and the number of runs they formed."""
    raw, kept, at, runs = text.encode(), [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(raw[at:start])
            runs += 1
        at = max(at, end)
    rest = b"".join([*kept, raw[at:]])
    return rest, len(raw) - len(rest), runs


def cut_repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with kept (the UTF-8 bytes that stay), removed and spans (numbers of bytes and of runs cut).

    A byte goes if any string of ``length`` bytes around it also starts
    elsewhere, in the same or another document; all copies go. A null text is
    an empty one. A repeated row is a document of its own, so its long texts
    go too. Other columns pass through; ones named like an added column are
    replaced.
    """

    @F.pandas_udf("kept binary, removed long, spans long")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [cut(text, [(s["start"], s["end"]) for s in found]) for text, found in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["kept", "removed", "spans"])

    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_row"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id", "text").alias("doc"),
    )
    found = stored(repeated_spans(packed.select("doc", "text"), length, anchor), "repeated-spans")
    hit = _touched(packed, found, "left_semi").join(found.hint("merge"), "doc", "left")
    less = F.when(F.col("spans").isNotNull(), without("text", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))))
    whole = F.struct(F.col("text").cast("binary").alias("kept"), F.lit(0).cast("long").alias("removed"), F.lit(0).cast("long").alias("spans"))
    both = hit.select("doc_row", F.coalesce(less, whole).alias("cut")).unionByName(
        _touched(packed, found, "left_anti").select("doc_row", whole.alias("cut"))
    )
    return with_columns_replaced(
        both.withColumnRenamed("doc_row", "doc"), docs.columns, {c: F.col("cut").getField(c) for c in ("kept", "removed", "spans")}
    )


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without long strings that occur again?"""
    found = cut_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        (F.octet_length("kept") + F.col("removed")).alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
