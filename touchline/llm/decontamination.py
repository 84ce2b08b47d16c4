"""Find and remove passages of benchmark items in training documents.

The items form one suffix automaton over words. Documents stream through it
word by word while it tracks the longest match that ends at each word; ten
matching words, or all words of a shorter item, are a hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import read_table, send_few_texts, stored, with_columns_replaced

WINDOW = 10
MAX_SHARE = 0.5
ITEM_WORDS_PER_AUTOMATON = 200_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMAL = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

HITS = "words long, starts array<int>, ends array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


def build_automaton(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> dict:
    """The generalised suffix automaton of (item_id, text) pairs, as plain containers.

    ``moves`` leads from state * words + word to the next state. ``reports``
    lists for a state the match lengths from which on items are hit there.
    """
    vocabulary: dict[bytes, int] = {}
    texts = [(item, [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]) for item, text in items]
    moves: list[dict[int, int]] = [{}]
    links, lengths = [-1], [0]

    def split(state: int, word: int, target: int) -> int:
        """The state that ``word`` leads to from ``state``, with no longer strings in it."""
        if lengths[target] == lengths[state] + 1:
            return target
        copy = len(moves)
        moves.append(dict(moves[target]))
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = copy
        while state >= 0 and moves[state].get(word) == target:
            moves[state][word] = copy
            state = links[state]
        return copy

    for _, text in texts:
        last = 0
        for word in text:
            if word in moves[last]:
                last = split(last, word, moves[last][word])
                continue
            new = len(moves)
            moves.append({})
            links.append(0)
            lengths.append(lengths[last] + 1)
            state = last
            while state >= 0 and word not in moves[state]:
                moves[state][word] = new
                state = links[state]
            if state >= 0:
                links[new] = split(state, word, moves[state][word])
            last = new

    own: dict[int, dict[int, set]] = {}
    for item, text in texts:
        needed, state = min(window, len(text)), 0
        for at, word in enumerate(text, 1):
            state = moves[state][word]
            if at >= needed:
                end = state
                while lengths[links[end]] >= needed:
                    end = links[end]
                own.setdefault(end, {}).setdefault(needed, set()).add(item)
    reports: dict[int, list] = {}
    for state in sorted(range(1, len(moves)), key=lengths.__getitem__):
        found = [(n, sorted(i for i in ids if i is not None)) for n, ids in own.get(state, {}).items()]
        if found := found + reports.get(links[state], []):
            reports[state] = found
    size = max(1, len(vocabulary))
    flat = {state * size + word: to for state, step in enumerate(moves) for word, to in step.items()}
    return {"vocabulary": vocabulary, "moves": flat, "links": links, "lengths": lengths, "reports": reports}


def match(words: Sequence[bytes], automaton: dict) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged (start, end) spans of hit words, and the ids of the items they belong to."""
    vocabulary, moves, reports = automaton["vocabulary"], automaton["moves"], automaton["reports"]
    links, lengths, size = automaton["links"], automaton["lengths"], max(1, len(vocabulary))
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    state = length = 0
    for at, word in enumerate(map(vocabulary.get, words), 1):
        if word is None:
            state = length = 0
            continue
        to = moves.get(state * size + word)
        while to is None:  # the root has a move for every known word
            state = links[state]
            length = lengths[state]
            to = moves.get(state * size + word)
        state = to
        length += 1
        if state in reports:
            for needed, ids in reports[state]:
                if length >= needed:
                    items.update(ids)
                    spans.append((at - needed, at))
    return merge(spans), items


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW, item_words: int = ITEM_WORDS_PER_AUTOMATON) -> DataFrame:
    """``docs`` as the struct ``doc``, with ``hits``: the number of words, the
    spans of hit words (from starts, up to ends) and the ids of hit items.

    ``items`` has item_id and text. One automaton holds about ``item_words``
    words; for more items the documents go through several in turn. Null and
    empty texts have no words, and items without words are never hit. Items
    with a null id are hit but not listed. Repeated items count once.
    """
    spark = docs.sparkSession
    send_few_texts(spark)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = 1 + total // (6 * item_words)
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.lit(None).cast(f"struct<{HITS}>").alias("hits")
    )
    for turn in range(turns):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        shared = spark.sparkContext.broadcast(build_automaton([tuple(row) for row in part], window))

        @F.pandas_udf(HITS)
        def scan(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
            automaton = shared.value
            for texts, before in batches:
                rows = []
                for text, starts, ends, ids in zip(texts, before["starts"], before["ends"], before["items"]):
                    words = words_of(text)
                    spans, hit = match(words, automaton)
                    if starts is not None:
                        spans, hit = merge([*spans, *zip(starts, ends)]), hit | set(ids)
                    rows.append((len(words), [a for a, _ in spans], [b for _, b in spans], sorted(hit)))
                yield pd.DataFrame(rows, columns=["words", "starts", "ends", "items"])

        # A filter on the hits would otherwise be moved below them and scan every text again.
        found = found.select("doc", scan.asNondeterministic()("doc.text", "hits").alias("hits"))
        if turn + 1 < turns:
            found = stored(found, "benchmark-hits")
    return found


def hit_words(hits: Column) -> Column:
    lengths = F.zip_with(hits["starts"], hits["ends"], lambda a, b: (b - a).cast("long"))
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)


def cut(text: str | None, starts: Sequence[int], ends: Sequence[int]) -> str | None:
    """``text`` without the words from ``starts`` up to ``ends`` and what stands between them."""
    if not len(starts):
        return text
    raw = text.encode()
    words = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        kept.append(raw[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_share: float = MAX_SHARE
) -> DataFrame:
    """``docs`` without passages of ``items``; documents that consist of them
    to more than ``max_share`` of their words go as a whole."""

    @F.pandas_udf("string")
    def without(texts: pd.Series, hits: pd.DataFrame) -> pd.Series:
        return pd.Series([cut(*row) for row in zip(texts, hits["starts"], hits["ends"])], dtype=object)

    found = find_hits(docs, items, window)
    hits = F.col("hits")
    kept = found.where(hit_words(hits) <= hits["words"] * max_share)
    return with_columns_replaced(kept, docs.columns, {"text": without(F.col("doc.text"), hits)}).select(*docs.columns)


def check_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and of which?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_hits(docs, read_table(spark, folder, "benchmark"))
    ids = F.array_sort("hits.items")
    return found.select(
        "doc.doc_id",
        F.col("hits.words").alias("n_words"),
        hit_words(F.col("hits")).alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("hits.starts") > 0).alias("contaminated"),
    )
