"""Source audits, lexical search and subword scores against brute force over small rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import lexical_search, source_audit, subword_model

LOWER = {c: c + 32 for c in range(65, 91)}
ODD_TEXTS = [None, "", "  \n", "...", "Word", "word word É é", "tie", "tie", "x" * 30_000]


def _texts(rng, n, words=60):
    """Made-up texts whose words follow a steep distribution."""
    return [" ".join(f"{'abcdefghij'[int(rng.paretovariate(1)) % 10]}{rng.choice('éxY,')}" for _ in range(rng.randint(0, words))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + _texts(rng, 300)
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s", "t", "ü", None]), "own") for i, t in enumerate(texts)]
    rows += [rows[20], (900, "rare", "xx", "alone", "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rank string")


def _audit(rows, least, listed):
    counts, having, expected = {}, {}, set()
    for row in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (row.text or "").translate(LOWER))
        lang, source = row.lang or "", row.source or ""
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        having.setdefault(lang, Counter()).update(set(terms))
    for lang, sources in counts.items():
        kept = [t for t, n in having[lang].items() if n >= least]

        def prices(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        average, own = prices(sum(sources.values(), Counter())), {s: prices(c) for s, c in sources.items()}
        for source, price in own.items():
            pairs = [(-sum(abs(price[t] - own[o][t]) for t in kept), o.encode()) for o in own if o != source]
            terms = [(average[t] - price[t], t.encode()) for t in kept if sources[source][t] and price[t] > average[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                expected |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return expected


@pytest.mark.parametrize("block", [512, 3])
def test_sources_differ_as_by_comparing_all_terms(spark, docs, monkeypatch, block):
    for name in ("TERMS_PER_BLOCK", "SOURCES_PER_BLOCK", "LEVELS_AT_ONCE"):
        monkeypatch.setattr(source_audit, name, block)
    found = source_audit.audit_sources(docs, 20, 4).collect()
    assert {tuple(r) for r in found} == _audit(docs.collect(), 20, 4) and len(found) == len(set(found))
    assert source_audit.audit_sources(docs.limit(0)).collect() == []


def test_search_finds_the_best_of_all_documents(spark, docs, monkeypatch):
    rng = random.Random(9)
    monkeypatch.setattr(lexical_search, "SHORT_POSTINGS", 60)
    monkeypatch.setattr(lexical_search, "RANGE", 16)
    items = [(i, t) for i, t in enumerate([*_texts(rng, 8, 30), "tie", "unheard", "", None])] + [(0, "tie"), (None, "word"), (None, "word")]
    table = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    texts = [(r.doc_id, words(r.text)) for r in docs.collect()]
    n, total, having = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts), Counter(t for _, w in texts for t in set(w))
    expected = []
    for item, text in set(items):
        scores = []
        for doc, own in texts:
            m = 25 + 75 * len(own) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
            if score := sum(weight(t) * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t in words(text)):
                scores.append((-score, doc))
        expected += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:5], 1)]
    for size in (2_000_000, 60):  # one turn, and several
        monkeypatch.setattr(lexical_search, "QUERY_BYTES_AT_ONCE", size)
        found = lexical_search.search_documents(docs, table, top=5).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert lexical_search.search_documents(docs.limit(0), table).collect() == []
    assert lexical_search.search_documents(docs, table.limit(0)).collect() == []


def test_all_segmentations_count():
    scores = {p: -i / 3 - 1 for i, p in enumerate([b" ", b"a", b"b", b" a", b"ab", b"ba", b" ab", b"bb"])}

    def ways(text):
        return 1.0 if not text else sum(math.exp(s) * ways(text[len(p):]) for p, s in scores.items() if text.startswith(p))

    for word in (b"a", b"ab", b"abba", b"bbabab"):
        assert subword_model.spell(word, scores, 3) == pytest.approx(math.log10(ways(b" " + word)))
    assert math.isfinite(subword_model.spell(b"ab" * 20_000, scores, 3))


@pytest.fixture(scope="module")
def ranks():
    pieces = [bytes([b]) for b in range(256)] + [b" a", b"ax", b" b", b" ax"]
    return {p: i for i, p in enumerate(pieces)}


@pytest.mark.parametrize("share", [1 / 500_000, 0.05, 2.0])
def test_scores_are_those_of_single_texts(spark, docs, ranks, monkeypatch, share):
    """Whichever words are common enough to be at hand, and with none of them."""
    monkeypatch.setattr(subword_model, "COMMON_SHARE", share)
    model = subword_model.train(docs.where("doc_id % 3 > 0"), ranks)
    words = lambda r: [*(r.text or "").encode().lower().split(), b""]
    counts = Counter(w for r in docs.collect() if r.doc_id % 3 for w in words(r))
    tokens, longest = sum(counts.values()), max(map(len, ranks))
    assert (model.tokens, model.distinct) == (tokens, len(counts))

    def probability(word):
        whole = (counts[word] + model.added) / (tokens + model.added * (len(counts) + 1))
        cut = 10 ** subword_model.spell(word, model.pieces.value, longest) if word else 0
        return (1 - model.spelled_share) * whole + model.spelled_share * cut

    found = subword_model.score_texts(docs, model)
    assert found.columns == ["doc_id", "lang", "source", "rank", "n_tokens", "n_known", "base_score", "score"]
    own = {r.doc_id: words(r) for r in docs.collect()}
    assert found.count() == docs.count()
    for r in found.collect():
        assert (r.n_tokens, r.n_known) == (len(own[r.doc_id]), sum(counts[w] > 0 for w in own[r.doc_id]))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in own[r.doc_id]))
        assert r.score == pytest.approx(sum(math.log10(probability(w)) for w in own[r.doc_id]))


def test_scores_without_texts(spark, docs, ranks):
    model = subword_model.train(docs.limit(0), ranks)
    assert subword_model.score_texts(docs.limit(0), model).collect() == []
    scored = subword_model.score_texts(docs, model).collect()
    assert len(scored) == docs.count() and all(r.n_known == 0 and np.isfinite(r.score) for r in scored)


def test_unseen_texts_are_no_less_likely_than_by_whole_words(spark, data_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = subword_model.score_documents(spark, os.path.join(data_dir, "sf0.01")).where("held_out")
    assert {zlib.crc32(str(r.doc_id).encode()) % 7 for r in found.select("doc_id").collect()} == {2}
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
