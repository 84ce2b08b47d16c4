"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints are compared at anchors, the words of a covering code. Each
fingerprint goes to every anchor within the code's covering radius plus the
allowed difference, so two near fingerprints meet at the anchor nearest to
either of them.

The 64 bits are cut into parts of which one differs in a single bit at most.
Hamming codes cover each part with radius 1, so a part of 32 bits has 2^27
anchors and a fingerprint goes to 17 of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, send_few_texts, stored
from touchline.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
MAX_DIFFERENCE = 3
HASH_SEED = 42
GROUP_SIZE = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the shingles' XXH64 hashes; 0 for a text of no words."""
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[: len(words) - span] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[span - 1 :].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes())


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit numbers."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def anchors(parts: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(index of the part, anchor) for every anchor within distance 2; the nearest ones come first.

    The lowest 2^m - 1 bits form a Hamming code: the exclusive or of the
    places of all set bits names the bit to flip for the nearest anchor. The
    other bits belong to the anchor as they are.
    """
    coded = (1 << ((width + 1).bit_length() - 1)) - 1
    one = np.uint64(1)

    def bit(place: np.ndarray) -> np.ndarray:
        return np.where(place > 0, one << (np.maximum(place, one) - one), np.uint64(0))

    syndrome = np.zeros(len(parts), np.uint64)
    for place in range(1, coded + 1):
        syndrome ^= ((parts >> np.uint64(place - 1)) & one) * np.uint64(place)
    nearest, index = parts ^ bit(syndrome), np.arange(len(parts))
    yield index, nearest
    for place in range(1, coded + 1):
        other = syndrome ^ np.uint64(place)
        far = other > place
        yield index[far], parts[far] ^ bit(np.uint64(place)) ^ bit(other[far])
    for place in range(coded, width):
        yield index, nearest ^ (one << np.uint64(place))


def _members(classes: DataFrame, max_difference: int) -> DataFrame:
    """(anchor, fingerprint, nearest) for every anchor that a fingerprint goes to."""
    parts = max_difference // 2 + 1
    bounds = [BITS * i // parts for i in range(parts + 1)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints, placed = batch["fingerprint"].to_numpy(np.int64), []
            for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
                mask = np.uint64((1 << (high - low)) - 1)
                bits = (prints.view(np.uint64) >> np.uint64(low)) & mask
                for turn, (index, anchor) in enumerate(anchors(bits, high - low)):
                    key = anchor * np.uint64(parts) + np.uint64(number)
                    placed.append((key.view(np.int64), prints[index], np.full(len(index), turn == 0)))
            yield pd.DataFrame(dict(zip(("anchor", "fingerprint", "nearest"), map(np.concatenate, zip(*placed)))))

    return classes.select("fingerprint").mapInPandas(place, "anchor long, fingerprint long, nearest boolean")


def spanning_links(prints: np.ndarray, max_difference: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected by near pairs, at most one for each fingerprint.

    ``prints`` are unsigned: of a negative number, NumPy counts the bits of the absolute value.
    Whatever is reached leaves the rest, so a dense group of n needs few passes over n.
    """
    rest = prints
    while len(rest) > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and len(rest):
            some = reached.pop()
            for one in some:
                near = np.bitwise_count(rest ^ one) <= max_difference
                if near.any():
                    found, rest = rest[near], rest[~near]
                    reached.append(found)
                    yield np.full(len(found), one), found
                if not len(rest):
                    break


def near_links(classes: DataFrame, max_difference: int = MAX_DIFFERENCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links (a, b) between distinct fingerprints; near pairs are connected by them, not all listed.

    An anchor with more than ``group_size`` fingerprints is cut into chunks,
    and each pair of chunks is compared by a task of its own.
    """
    members = _members(classes, max_difference)
    large = members.groupBy("anchor").count().where(F.col("count") > group_size)
    chunks = F.ceil(F.col("count") / group_size)
    own = F.pmod(F.xxhash64("fingerprint"), chunks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), chunks - 1), lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    dealt = (
        members.join(stored(large, "simhash-large-anchors"), "anchor", "left")
        .select("anchor", "fingerprint", "nearest", F.explode(F.when(F.col("count").isNull(), whole).otherwise(pairs)).alias("pair"))
        .select("anchor", "pair.i", "pair.j", "fingerprint", "nearest")
        .repartition("anchor", "i", "j")
        .sortWithinPartitions("anchor", "i", "j")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = held[["anchor", "i", "j"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            yield from linked(held.iloc[: starts[-1]], starts)
            held = held.iloc[starts[-1] :].reset_index(drop=True)
        if held is not None:
            yield from linked(held, np.array([0, len(held)]))

    def linked(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        seen = np.r_[0, np.cumsum(rows["nearest"].to_numpy(bool))]
        sizes = np.diff(bounds)
        several = (sizes > 1) & (seen[bounds[1:]] > seen[bounds[:-1]])
        links = [
            link
            for start, size in zip(bounds[:-1][several], sizes[several])
            for link in spanning_links(prints[start : start + size], max_difference)
        ]
        if links:
            yield pd.DataFrame({name: np.concatenate(ends).view(np.int64) for name, ends in zip("ab", zip(*links))})

    return dealt.mapInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_difference: int = MAX_DIFFERENCE
) -> DataFrame:
    """doc_id, hash (of the text), fingerprint, component and component_id for every row of ``docs``.

    Two documents are linked if their fingerprints differ in ``max_difference``
    bits or fewer; ``component`` names the group that links reach and
    component_id is its least doc_id (null if it has none). Null and empty
    texts have fingerprint 0 and are linked like any other. Repeated rows give
    repeated results; other columns are ignored.
    """
    send_few_texts(docs.sparkSession)
    printed = stored(
        docs.select("doc_id", F.xxhash64("text").alias("hash"), fingerprints(F.col("text"), shingle_words).alias("fingerprint")),
        "simhash-fingerprints",
    )
    classes = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "simhash-classes")
    found = connected_components(near_links(classes, max_difference))
    named = classes.join(found, classes.fingerprint == found.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    names = stored(named.drop("least").join(least, "component"), "simhash-components")
    return printed.join(names, "fingerprint").select("doc_id", "hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_difference: int = MAX_DIFFERENCE
) -> DataFrame:
    """``docs`` with one document of each group, that with the least doc_id (null last)."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "hash")
    kept = (
        near_duplicate_groups(docs, shingle_words, max_difference)
        .groupBy("component")
        .agg(F.min(order).alias("k"))
        .select(F.col("k.doc_id").alias("_kept_id"), F.col("k.hash").alias("_kept_hash"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.xxhash64("text") == F.col("_kept_hash"))
    return docs.join(stored(kept, "simhash-kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are nearly the same?"""
    found = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
