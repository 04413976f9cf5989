"""Divergence of sources against a version that compares term by term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from shoppulse.llm import source_divergence as sd

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows: list, top: int) -> list:
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, found in docs.items():
        kept = sorted((t for t in found if found[t] >= 3), key=str.encode)
        sources = {s: c for (g, s), c in uses.items() if g == lang}
        whole = sum(sources.values(), Counter())
        share = lambda c, kept=kept: [1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept]
        gain = lambda p, q: (p - q) ** 2 // q
        shares, all_shares = {s: share(c) for s, c in sources.items()}, share(whole)
        for s, p in shares.items():
            pairs = [(o, sum(map(gain, p, q))) for o, q in shares.items() if o != s]
            terms = [(t, gain(a, b)) for t, a, b in zip(kept, p, all_shares, strict=True) if sources[s][t] and a > b]
            for part, items, most in ("pair", pairs, None), ("term", terms, top):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return sorted(out)


def sample_rows() -> list:
    random = np.random.default_rng(5)
    words = ["the", "The", "of", "straße", "ÉTÉ", "été", "a1b", "don't", "中文", *[f"w{chr(97 + i)}" for i in range(26)]]
    rows = []
    for _ in range(120):
        picked = random.zipf(1.4, random.integers(0, 60)) % len(words)
        rows.append((" ".join(words[i] for i in picked), ["en", "de"][random.integers(2)], f"s{random.integers(4)}"))
    rows += [("the copy repeats", "en", "hot")] * 80 + [(None, "en", "mute"), ("the of", None, "s1"), ("x", None, None)]
    return rows + [("only once here", "fr", "s1"), ("", "fr", "s2"), ("long " * 50_000, "en", "s1")]


def test_matches_term_by_term(spark, monkeypatch):
    monkeypatch.setattr(sd, "TASK_TERMS", 7)
    rows = sample_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(6)
    found = sd.source_divergence(table, top=5).collect()
    assert sorted(map(tuple, found)) == plain(rows, 5)


def test_blocks_of_columns_agree(monkeypatch):
    shares = np.random.default_rng(6).integers(1, 10**6, (50, 6)) // 10**4 * 10**4 + 1
    expected = [[sum(int((p - q) ** 2 // q) for p, q in zip(a, b, strict=True)) for b in shares.T] for a in shares.T]
    for columns in 1, 60, 10_000:
        monkeypatch.setattr(sd, "BLOCK_COLUMNS", columns)
        assert sd.compare_block(shares).tolist() == expected


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
