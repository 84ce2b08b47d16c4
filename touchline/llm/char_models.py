"""Character language models over several labels, kept in sorted hash arrays.

For each label a model holds the probability of a character after the ones
before it, up to ``order - 1`` of them. Two ways of smoothing are on offer:
interpolated Kneser-Ney, and Witten-Bell, which interpolates the contexts of a
variable-order Markov model.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import stored

EDGE, SPACE = 1, 32
BASE, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
CHUNK = 1 << 17
# A model has a dense column for each label, so more labels than this get several models.
LABELS_PER_MODEL = 20


def _letter_table() -> np.ndarray:
    """Letters and the marks on them stay; all other characters become spaces."""
    return np.array([c if unicodedata.category(chr(c))[0] in "LM" else SPACE for c in range(1 << 16)], np.uint32)


class Encoder:
    """Texts as one array of code points, each text after ``order - 1`` edge marks."""

    def __init__(self, order: int, letters_only: bool):
        self.edge = order - 1
        self.table = _letter_table() if letters_only else None

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The code points and where each text's edge marks start."""
        texts = [t.lower() for t in texts] if self.table is not None else texts
        gap = " " * self.edge
        codes = np.frombuffer("".join(gap + t for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = np.cumsum([0, *(len(t) + self.edge for t in texts)])[:-1]
        if self.table is not None:
            codes = np.where(codes < len(self.table), self.table[np.minimum(codes, len(self.table) - 1)], codes)
        else:
            codes = codes.copy()
        for i in range(self.edge):
            codes[starts + i] = EDGE
        if self.table is not None:
            keep = np.r_[True, (codes[1:] != SPACE) | (codes[:-1] != SPACE)]
            starts = (np.cumsum(keep) - keep)[starts]
            codes = codes[keep]
        return codes, starts


def hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """At k - 1: a hash of the k code points that end at each place (fewer at the beginning)."""
    single = (codes.astype(np.uint64) + np.uint64(1)) * SPREAD
    found = [single]
    for _ in range(1, order):
        longer = single.copy()
        longer[1:] += found[-1][:-1] * BASE
        found.append(longer)
    return found


def sample_by_label(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of each label (all, if fewer), chosen by a hash of ``key``.

    ``rows`` has a column label, without nulls.
    """
    shares = stored(rows.groupBy("label").agg((most / F.count("*")).alias("_share")), "label-shares")
    unit = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)
    return rows.withColumn("_unit", unit).join(shares, "label").where("_unit < _share").select(*rows.columns)


def count_grams(rows: DataFrame, order: int, letters_only: bool) -> DataFrame:
    """label, gram, n: how often each run of ``order`` characters occurs in the texts of a label.

    ``rows`` (label, text) is a bounded sample, and so is what comes back.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(order, letters_only)
        for batch in batches:
            for label, texts in batch.groupby("label")["text"]:
                codes, _ = encode(texts.tolist())
                grams = np.lib.stride_tricks.sliding_window_view(codes, order)
                _, first, n = np.unique(hashes(codes, order)[-1][order - 1 :], return_index=True, return_counts=True)
                inside = grams[first, -1] != EDGE
                strings = [g.tobytes().decode("utf-32-le", "surrogatepass") for g in grams[first[inside]]]
                yield pd.DataFrame({"label": label, "gram": strings, "n": n[inside]})

    counted = rows.select("label", "text").mapInPandas(count, "label string, gram string, n long")
    return counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def _columns(keys: np.ndarray, table: pd.DataFrame, labels: list[str]) -> np.ndarray:
    """``table`` (key, label, v) as a matrix: a row for each of the sorted ``keys``, a column for each label."""
    out = np.zeros((len(keys), len(labels)))
    np.add.at(out, (np.searchsorted(keys, table["key"].to_numpy()), table["label"].to_numpy()), table["v"].to_numpy())
    return out


def fit(counts: pd.DataFrame, order: int, kneser_ney: bool, characters: int | None = None) -> dict:
    """The model of ``counts`` as plain arrays.

    ``characters`` is the size of the alphabet, by default that of ``counts``;
    models must share it for their log-likelihoods to be comparable.

    ``grams[k]`` and ``logs[k]`` hold k + 1 characters' hashes, sorted, and the
    log-probability of the last for each label; ``contexts[k]`` and
    ``backoffs[k]`` what a context of k + 1 characters leaves to shorter ones.
    """
    labels = sorted(counts["label"].unique())
    codes = np.frombuffer("".join(counts["gram"]).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, order)
    column = np.searchsorted(np.array(labels, object), counts["label"].to_numpy(object))
    hashed = np.zeros((len(codes), order + 1), np.uint64)  # at k: of the last k characters
    before = np.zeros((len(codes), order), np.uint64)  # at k: of the k characters before the last
    single = (codes.astype(np.uint64) + np.uint64(1)) * SPREAD
    power = np.uint64(1)
    for k in range(order):
        hashed[:, k + 1] = hashed[:, k] + single[:, order - 1 - k] * power
        if k + 1 < order:
            before[:, k + 1] = before[:, k] + single[:, order - 2 - k] * power
        power = np.uint64(int(power) * int(BASE) % (1 << 64))
    characters = characters or len(np.unique(codes[:, -1])) + 1
    model = {"labels": labels, "order": order, "grams": [], "logs": [], "contexts": [], "backoffs": []}
    model["unseen"] = -np.log(characters)
    lower, lower_keys = np.full((1, len(labels)), 1.0 / characters), np.zeros(1, np.uint64)
    for k in range(1, order + 1):
        rows = pd.DataFrame({"key": hashed[:, k], "label": column, "context": before[:, k - 1], "suffix": hashed[:, k - 1], "v": counts["n"].to_numpy(float)})
        if kneser_ney and k < order:  # how many characters it follows, not how often it occurs
            rows = rows.assign(longer=hashed[:, k + 1]).drop_duplicates(["label", "longer"]).assign(v=1.0)
        seen = rows.groupby(["key", "label", "context", "suffix"], as_index=False)["v"].sum()
        once, twice = (seen["v"] == 1).sum(), (seen["v"] == 2).sum()
        discount = once / (once + 2 * twice) if kneser_ney and once and twice else 0.5 * kneser_ney
        keys, first = np.unique(seen["key"].to_numpy(), return_index=True)
        contexts = np.unique(seen["context"].to_numpy())
        at = seen.assign(key=seen["context"])
        total, kinds = _columns(contexts, at, labels), _columns(contexts, at.assign(v=1.0), labels)
        left = discount * kinds if kneser_ney else kinds
        whole = total if kneser_ney else total + kinds
        backoff = np.divide(left, whole, out=np.ones_like(whole), where=whole > 0)
        context = np.searchsorted(contexts, seen["context"].to_numpy()[first])
        own = np.maximum(_columns(keys, seen, labels) - discount, 0)
        own = np.divide(own, whole[context], out=np.zeros_like(own), where=whole[context] > 0)
        lower = own + backoff[context] * lower[np.searchsorted(lower_keys, seen["suffix"].to_numpy()[first])]
        lower_keys = keys
        model["grams"].append(keys)
        model["logs"].append(np.log(lower).astype(np.float32))
        if k > 1:
            model["contexts"].append(contexts)
            model["backoffs"].append(np.log(backoff).astype(np.float32))
        else:
            model["unseen"] = (np.log(backoff[0]) - np.log(characters)).astype(np.float32)
    return model


def fit_all(counts: DataFrame, order: int, kneser_ney: bool, labels_per_model: int = LABELS_PER_MODEL) -> list[dict]:
    """Models of all labels in ``counts``, in the order of the labels; the driver holds the counts of one at a time."""
    counts = stored(counts, "gram-counts")
    labels = sorted(row["label"] for row in counts.select("label").distinct().collect())
    characters = counts.select(F.substring("gram", order, 1)).distinct().count() + 1
    groups = [labels[i : i + labels_per_model] for i in range(0, len(labels), labels_per_model)]
    return [fit(counts.where(F.col("label").isin(group)).toPandas(), order, kneser_ney, characters) for group in groups]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def log_likelihoods(texts: Sequence[str], model: dict, encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Each text's log-likelihood for every label, and the number of characters it sums."""
    codes, starts = encode(texts)
    order = model["order"]
    hashed = hashes(codes, order)
    inside = np.flatnonzero(codes != EDGE)
    scores = np.zeros((len(codes), len(model["labels"])), np.float32)
    for k in range(order, 0, -1):
        at, found = _find(model["grams"][k - 1], hashed[k - 1][inside])
        scores[inside[found]] += model["logs"][k - 1][at[found]]
        inside = inside[~found]
        if k > 1:
            at, found = _find(model["contexts"][k - 2], hashed[k - 2][inside - 1])
            scores[inside[found]] += model["backoffs"][k - 2][at[found]]
    scores[inside] += model["unseen"]
    sums = np.add.reduceat(scores, starts, axis=0, dtype=np.float64)
    return sums, np.add.reduceat((codes != EDGE).astype(np.int64), starts)


def in_chunks(texts: Sequence[str]) -> Iterator[list[str]]:
    """Runs of whole texts of about ``CHUNK`` characters, to bound memory."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def score(texts: Sequence[str], model: dict, encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """``log_likelihoods`` of any number of texts."""
    parts = [log_likelihoods(chunk, model, encode) for chunk in in_chunks(texts)]
    if not parts:
        return np.zeros((0, len(model["labels"]))), np.zeros(0, np.int64)
    return np.concatenate([s for s, _ in parts]), np.concatenate([n for _, n in parts])


def score_all(texts: Sequence[str], models: list[dict], encode: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """``score`` with the labels of all ``models`` side by side."""
    found = [score(texts, model, encode) for model in models]
    return np.concatenate([sums for sums, _ in found], axis=1), found[0][1]
