"""Operators on texts against brute force over small rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import decontamination, language_id, line_dedup, mixing, repeated_strings, secret_scan, simhash


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, "abc"[min(2, i % 5)] if i % 50 else None, rng.randint(1, 50)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix_sources(docs, F.col("size"), F.lit(1.0)).collect()
    again = mixing.mix_sources(docs.repartition(3), F.col("size"), F.lit(1.0)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    total = sum(r.size for r in found)
    open_weight, left, expected = {"a": 5, "b": 2, "c": 1, None: 5}, float(total), {}
    sizes = {s: sum(r.size for r in found if r.source == s) for s in open_weight}
    while full := [s for s, w in open_weight.items() if left * w / sum(open_weight.values()) > 3 * sizes[s]]:
        for s in full:
            expected[s] = 3 * sizes[s]
            left -= expected[s]
            del open_weight[s]
    expected |= {s: left * w / sum(open_weight.values()) for s, w in open_weight.items()}
    for s, goal in expected.items():
        own = [r for r in found if r.source == s]
        assert own[0].target == pytest.approx(goal)
        assert abs(sum(r.taken for r in own) - goal) <= 25
        assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size for r in own)


def test_better_documents_come_first(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("string").alias("source"))
    good = F.col("doc_id") % 4 < 2
    found = mixing.mix_sources(docs, F.lit(10), F.when(good, 4.0).otherwise(1.0), weights=(3.0, 1.0))
    shares = {r.good: r.share for r in found.where("source = '1'").groupBy(good.alias("good")).agg(F.avg(F.col("taken") / 10).alias("share")).collect()}
    assert shares[True] > 1.3 * shares[False]


def test_later_copies_of_line_passages_go(spark):
    passage = "one\ntwo\nthree\nfour"
    texts = [f"start\n{passage}\nend", f"{passage}\nrest", "one\ntwo\nother", f"x\n{passage}\n{passage}", "\n\n\n\n"]
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(_docs(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: ("rest", 4), 2: (texts[2], 0), 3: ("x", 8), 4: (texts[4], 0)}


def test_parts_of_a_credential_count_only_together(spark):
    # made-up credentials
    access, secret, address = "AKIA" + "Q7" * 8, "aB3/" * 10, "https://store.example.org/x"
    texts = [f"{access} {secret} {address}", f"{secret} {address}", f"{access} {'x ' * 400}{secret}", "Token='abc' api_key: abcdef"]
    found = {r.doc_id: [secret_scan.KINDS[s.kind] for s in r.spans] for r in secret_scan.scan_secrets(_docs(spark, texts)).collect()}
    assert found == {0: ["access", "secret", "address"], 1: [], 2: ["access"], 3: ["assign"]}


def test_assigned_secrets_count_as_parts(spark):
    # made-up credentials
    access, secret, address = "AKIA" + "Q7" * 8, "aB3/" * 10, "https://store.example.org/x"
    texts = [f"{access} AWS_SECRET_ACCESS_KEY={secret}", f"{access} secret=abcdef {address}", f"api_key={access} {address}", f"secret=abcdef {address}"]
    found = {r.doc_id: [secret_scan.KINDS[s.kind] for s in r.spans] for r in secret_scan.scan_secrets(_docs(spark, texts)).collect()}
    assert found == {0: ["access", "secret"], 1: ["access", "assign", "address"], 2: ["assign", "access"], 3: ["assign"]}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"aa": ["bana", "kala", "mana"], "bb": ["streng", "wurst", "pfund"]}  # made-up languages
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i in range(200) for lang in ("aa" if i % 2 else "bb",)]
    model = language_id.train(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string"))
    tested = spark.createDataFrame([*rows[150:], (900, "qqq xxx zzz " * 30, None), (901, "123", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(tested, model).collect()}
    assert all(found[i].lang_pred == lang and found[i].accepted and found[i].score > 0.9 for i, _, lang in rows[150:])
    assert not found[900].accepted and (found[901].lang_pred, found[901].score) == ("und", 0.0)


def test_every_labelled_language_is_learnt(spark):
    # made-up languages of three letters each
    rows = [(5 * i + k, "".join(chr(0x4E00 + 3 * i + j % 3) for j in range(k, 30)), f"l{i}") for i in range(230) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.train(docs)).collect()
    assert len(found) == len(rows) and all(r.lang_pred == r.lang for r in found)


def test_languages_of_one_document_are_learnt(spark):
    # made-up languages of one letter each
    docs = spark.createDataFrame([(i, chr(0x4E00 + i) * 30, f"l{i}") for i in range(60)], "doc_id long, text string, lang string")
    assert len(language_id.train(docs)["labels"]) == 60


@pytest.mark.parametrize(("difference", "group_size"), [(3, 20_000), (3, 5), (1, 5), (5, 20_000)])
def test_near_fingerprints_are_connected_as_by_comparing_all(spark, difference, group_size):
    rng = np.random.default_rng(difference)
    centres = rng.integers(-(2**63), 2**63, 15)
    flips = [np.bitwise_xor.reduce([np.int64(0), *(np.int64(1) << rng.integers(0, 64, rng.integers(0, 5)))]) for _ in range(300)]
    prints = sorted({int(centres[i % 15] ^ f) for i, f in enumerate(flips)})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.near_links(table, difference, group_size).collect()]

    def groups(pairs):
        names = {p: p for p in prints}
        for _ in prints:
            before = dict(names)
            for a, b in pairs:
                names[a] = names[b] = min(names[a], names[b])
            if names == before:
                return names

    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= difference]
    assert groups(links) == groups(near)
    assert {tuple(sorted(x)) for x in links} <= set(near)


def test_the_highest_bit_counts_like_any_other(spark):
    def linked(difference):
        table = spark.createDataFrame([(0,), (difference - 2**64,)], "fingerprint long")
        return simhash.near_links(table).count() == 1

    assert linked(1 << 63 | 1 << 5 | 1) and not linked(0b1111 << 60)


def test_benchmark_passages_are_found_and_cut(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh")
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([4, 12, 9, 15, 30, 0])]
    texts = [" ".join(word() for _ in range(60)) for _ in range(40)] + [f"Ünder {items[3][1].upper()}! {items[4][1]}", None]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for item_words in (200_000, 4):  # one automaton, and several in turn
        found = decontamination.find_hits(_docs(spark, texts), benchmark, item_words=item_words).collect()
        for row in found:
            own, hit, ids = (row.doc.text or "").lower(), set(), set()
            own = re.findall(r"\w+", own)
            for item, text in items:
                text = text.split()
                n = min(10, len(text))
                windows = {tuple(text[j : j + n]) for j in range(len(text) - n + 1)} if n else set()
                for j in range(len(own) - n + 1):
                    if tuple(own[j : j + n]) in windows:
                        hit |= set(range(j, j + n))
                        ids.add(str(item))
            spans = {k for a, b in zip(row.hits.starts, row.hits.ends) for k in range(a, b)}
            assert (row.hits.words, spans, set(row.hits["items"])) == (len(own), hit, ids)
    clean = decontamination.remove_benchmark_passages(_docs(spark, ["Keep this. " + items[4][1] + " and this " + "x " * 60]), benchmark)
    assert clean.first().text.startswith("Keep this.  and this x")


def test_strings_that_occur_twice_are_cut_everywhere(spark):
    rng = random.Random(4)
    some = lambda n: "".join(rng.choices("abé ", k=n))
    shared, other = some(60), some(25)
    texts = [some(50) + shared + some(9), shared[5:] + some(30), some(20) + other, other + some(3) + other, "z" * 80, some(19), shared]
    length = 20
    raw = [t.encode() for t in texts]
    seen: dict[bytes, int] = {}
    for t in raw:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    for row in repeated_strings.cut_repeated_strings(_docs(spark, texts), length, anchor=12).collect():
        t = raw[row.doc_id]
        gone = {k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(i, i + length)}
        assert bytes(row.kept) == bytes(b for k, b in enumerate(t) if k not in gone)
        assert (row.removed, row.spans) == (len(gone), len({k for k in gone if k - 1 not in gone}))
