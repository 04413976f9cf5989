"""Searches, joins and removals against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoppulse.llm import license_scan, line_dedup, ngram_join, suffix_dedup, topk, url_reputation
from shoppulse.llm.components import connected
from shoppulse.llm.license_texts import KNOWN_LICENSES, known_licenses


def table(spark, texts, first: int = 0):
    """Documents with columns whose names the operators use themselves."""
    docs = spark.createDataFrame([(first + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return docs.withColumns({"id": F.lit("x"), "tag": F.lit(1), "node": F.lit(None).cast("long")})


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.random()}"
    return words


def similar(a: set, b: set) -> bool:
    return 100 * len(a & b) >= 80 * len(a | b) > 0


def test_ngram_components_match_brute_force(spark):
    rng = random.Random(5)
    bases = [[f"W{rng.randrange(3000)}" for _ in range(n)] for n in (40, 62, 300)]
    texts = [" ".join(edited(rng, rng.choice(bases), rng.choice([0, 1, 2, 3, 5]))) for _ in range(200)]
    texts += [None, "", " \n", "a b", "A\tB", "a b c d e", "a b c d e"]
    found = {r.doc_id: r for r in ngram_join.similar_documents(table(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similar(sets[i], sets[j]) and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {
        i: (len(sets[i]), component[i]) for i in range(len(texts))
    }
    assert ngram_join.similar_documents(table(spark, [None]).limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (7, 7)], "x long, y long")
    assert {r.node: r.component for r in connected(links).collect()} == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


@pytest.mark.parametrize("sizes, edits", [((1, 4, 5, 12, 40), [0, 0, 1, 3]), ((76, 84, 92, 150), [0, 4, 6, 8, 15])])
def test_line_dedup_matches_brute_force(spark, sizes, edits):
    rng = random.Random(6)
    bases = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in sizes]
    texts = ["\n".join(" ".join(edited(rng, b, rng.choice(edits))) for b in rng.choices(bases, k=4)) for _ in range(60)]
    texts += [None, "", "\n\n", "x  y\ny x", "a b c d"]
    earlier: list[set] = []
    for row in sorted(line_dedup.remove_repeated_lines(table(spark, texts)).collect(), key=lambda r: r.doc_id):
        text, kept = texts[row.doc_id], []
        for line in [] if text is None else text.split("\n"):
            words = set(line.split(" ")) - {""}
            if not any(similar(words, other) for other in earlier):
                kept.append(line)
            earlier.append(words)
        assert row.text == (None if text is None else "\n".join(kept))
    assert line_dedup.remove_repeated_lines(table(spark, [None]).limit(0)).count() == 0


def test_lines_that_share_a_single_word_are_not_compared(spark):
    lines = [" ".join(["shared", *(f"w{i}x{k}" for k in range(20))]) for i in range(50)]
    lines += [lines[0] + " more"]
    docs = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    sets = line_dedup.as_sets(docs, line_dedup.frequencies(docs.withColumnRenamed("line", "text")))
    heads = sets.select(
        F.struct("id").alias("at"), F.xxhash64("words").alias("node"), line_dedup.first_words(F.col("words")).alias("first_words")
    )
    compared = {r.id for part in range(line_dedup.PASSES) for r in line_dedup.sharing(heads, part).collect()}
    assert compared == {0, 50}


def test_lines_that_share_two_rare_words_are_not_compared(spark):
    lines = [" ".join(["rare", "pair", *(f"w{i}x{k}" for k in range(20) for _ in range(60))]) for i in range(30)]
    lines += [lines[0] + " more"]
    docs = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    sets = line_dedup.as_sets(docs, line_dedup.frequencies(docs.withColumnRenamed("line", "text")))
    heads = sets.select(
        F.struct("id").alias("at"), F.xxhash64("words").alias("node"), line_dedup.first_words(F.col("words")).alias("first_words")
    )
    compared = {r.id for part in range(line_dedup.PASSES) for r in line_dedup.sharing(heads, part).collect()}
    assert compared == {0, 30}


def test_only_lines_that_may_match_are_read_again(spark, monkeypatch):
    lines = [" ".join(["three", "rare", "words", *(f"w{i}x{k}" for k in range(20) for _ in range(60))]) for i in range(30)]
    lines += [lines[0] + " more"]
    asked, word_sets = [], line_dedup.word_sets

    def noted(nodes, *rest):
        asked.append(nodes.count())
        return word_sets(nodes, *rest)

    monkeypatch.setattr(line_dedup, "word_sets", noted)
    found = line_dedup.remove_repeated_lines(table(spark, lines)).collect()
    assert {r.doc_id for r in found if r.n_removed} == {30}
    assert asked == [2]


def test_short_lines_match_with_one_word_more(spark):
    lines = ["a b c d", "a b e c d", "a b c", "b c d", "f a b c d e", "a b c x", "g h i j k l", "l k i m h j g", "g h i j k n"]
    found = line_dedup.remove_repeated_lines(table(spark, lines)).collect()
    assert {r.doc_id for r in found if r.n_removed} == {1, 4, 7}


def test_lines_apart_from_white_space_are_repeats(spark):
    line = "one two three four five"
    texts = [f"{line}\r\n\r\nx", f"first\r\n\r\n{line}\n" + line.replace(" ", "\t"), None, ""]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], "first\r\n\r", None, ""]


def test_repeated_strings_match_brute_force(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcd ") for _ in range(400)) for _ in range(4)]
    part = [
        lambda: rng.choice(bases)[rng.randint(0, 200) :][: rng.randint(50, 220)],
        lambda: "x" * rng.randint(1, 150),
        lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(0, 90))),
    ]
    texts = ["".join(rng.choice(part)() for _ in range(rng.randint(0, 6))) for _ in range(150)] + [None, "", "ab" * 300]
    found = {r.doc_id: r for r in suffix_dedup.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = [True] * 100
            seen.add(data[k : k + 100])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans, bytes(found[i].kept)) == (len(data), sum(gone), spans, kept)
    assert suffix_dedup.remove_repeats(table(spark, [None]).limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 6])
def test_repeated_rows_count_as_one_document(spark, partitions):
    rng = random.Random(4)
    one, two, other = ("".join(rng.choice("abcd ") for _ in range(300)) for _ in range(3))
    rows = [(None, one), (None, one), (1, two), (1, two), (1, two), (2, two + other), (2, two + other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = suffix_dedup.remove_repeats(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in found) == {(None, one): 2, (1, two): 3, (2, other): 2}


@pytest.mark.parametrize("size", [0, 1, 5, 700])
def test_top_k_matches_brute_force(spark, size):
    rng = random.Random(7)
    vectors = {i: [rng.randint(-9, 9) for _ in range(rng.choice([3, 3, 2, 0]))] for i in range(size)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    found = {tuple(r) for r in topk.top_k(rows, rows.where("vec_id % 50 = 0"), k=4).collect()}
    expected = set()
    for q in range(0, size, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:4])}
    assert found == expected


def test_top_k_over_several_blocks_counts_repeated_ids_once(spark):
    rng = random.Random(8)
    rows = [(i % 640, [rng.randint(-9, 9) for _ in range(6)]) for i in range(700)]  # some ids have two vectors
    rows += rows[:100] + [(None, [9] * 6), (3, None)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(7)
    asked = table.where("vec_id % 20 = 0")
    found = {tuple(r) for r in topk.top_k(table, asked, k=5, candidate_block=90, query_block=7).collect()}
    scores = {}
    usable = [(i, v) for i, v in rows if i is not None and v is not None]
    for q, query in usable:
        for i, vector in usable:
            if q % 20 == 0 and i != q:
                score = sum(a * b for a, b in zip(query, vector))
                scores[q, i] = max(score, scores.get((q, i), score))
    expected = set()
    for q in range(0, 640, 20):
        best = sorted((-score, i) for (of, i), score in scores.items() if of == q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert found == expected


def test_urls_and_rules(spark):
    urls = [
        (0, "HTTPS://WWW.Example.com/en/x?q=/", "www.example.com", "/en/x", "www.example.com/en/", "allow"),
        (1, "http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
        (2, "http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (3, "http://x.net/fr/1#a", "x.net", "/fr/1", "net/fr/", "block"),
        (4, "x.net/fr/1", "", "", None, "allow"),
        (5, None, "", "", None, "allow"),
        (6, "http://b.org#top", "b.org", "", None, "allow"),
    ]
    pages = spark.createDataFrame([u[:2] for u in urls], "page_id long, url string")
    none = spark.createDataFrame([], "page_id long, bad int")
    for outcomes in (none, none.union(spark.createDataFrame([(6, None), (None, 1)], none.schema))):
        found = url_reputation.judge_urls(pages, outcomes).collect()
        assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found) == [(u[0], *u[2:]) for u in urls]


def test_registered_domains(spark):
    names = {
        "a.b.example.com": ("example.com", "com"), "example.com:8080": ("example.com", "com"), "u:p@x.org": ("x.org", "org"),
        "www.shop.co.uk": ("shop.co.uk", "co.uk"), "docs.me.github.io": ("me.github.io", "github.io"),
        "github.io": ("github.io", "github.io"), "b.s3.amazonaws.com": ("b.s3.amazonaws.com", "s3.amazonaws.com"),
        "localhost": ("localhost", "localhost"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(name,) for name in names], "host string")
    found = hosts.select("host", *url_reputation.levels(F.col("host"))).collect()
    assert {host: (domain, suffix) for host, domain, suffix in found} == names
    ((domain, _),) = hosts.where("host LIKE 'docs%'").select(*url_reputation.levels(F.col("host"), [])).collect()
    assert domain == "github.io"


def test_only_hosts_proven_bad_are_blocked(spark):
    # Made-up outcomes: one host with many bad pages, one with a single bad page, one good.
    hosts = ["bad.a.org"] * 200 + ["rare.b.org"] + ["good.c.org"] * 200
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int(i <= 200)) for i in range(401)], "page_id long, bad int")
    verdicts = url_reputation.judge_urls(pages, outcomes).groupBy("host").agg(F.min("verdict"), F.max("verdict")).collect()
    assert {r[0]: r[1:] for r in verdicts} == {
        "bad.a.org": ("block", "block"), "rare.b.org": ("allow", "allow"), "good.c.org": ("allow", "allow")
    }


def test_hosts_of_bad_documents_are_blocked(spark, scratch_dir):
    # Made-up pages: their urls end in the document's id, which differs from the page's.
    ends = ["", "/", ".html", "?page=2", "#top"]
    pages = [(i, f"http://{'bad' if i < 200 else 'good'}.a{i // 200}.org/en/{1000 + i}{ends[i % 5]}") for i in range(400)]
    pages.append((400, "http://none.b.org/en/"))
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{scratch_dir}/pages.parquet")
    labels = [(1000 + i, int(i >= 200)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    found = {r.page_id: r.verdict for r in url_reputation.page_verdicts(spark, scratch_dir).collect()}
    assert found == {i: "block" if i < 200 else "allow" for i in range(401)}


def test_license_copies_are_found(spark):
    known = spark.createDataFrame(KNOWN_LICENSES, "license string, license_text string")
    mit = dict(KNOWN_LICENSES)["MIT"]
    texts = [
        "MIT Licence\n\nCopyright (c) 2020 Jane Doe\nAll rights reserved.\n" + mit.upper().replace(",", " ;"),
        mit, mit + " but not quite", None, "", "  ...\n",
    ]
    found = license_scan.scan_licenses(table(spark, texts), known).collect()
    assert {r.doc_id: r.license for r in found} == {0: "MIT", 1: "MIT", 2: None, 3: None, 4: None, 5: None}
    assert Counter(r.digest for r in found).most_common(1)[0][1] == 3


def test_whole_licenses_are_found_in_any_layout(spark, scratch_dir):
    known = known_licenses()
    mit = dict(KNOWN_LICENSES)["MIT"]
    expected, texts = ["MIT", "MIT"], ["The MIT License (MIT)\n\nCopyright Node.js contributors. All rights reserved.\n" + mit, "Copyright The Authors\n" + mit]
    for name, text in known:
        # Lines that name a holder stay as they are; all other paragraphs are set anew.
        parts = [p if re.search(r"(?i)copyright\s+(\(c\)|\[)", p) else textwrap.fill(p, 47) for p in re.split(r"\n\s*\n", text)]
        expected += [name, name]
        texts += [text, "\n\n".join(parts)]
    table(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r.license for r in license_scan.document_licenses(spark, scratch_dir).collect()}
    assert [found[i] for i in range(len(texts))] == expected
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(expected)


@pytest.mark.parametrize("key", [7, None])
def test_texts_of_one_id_are_told_apart(spark, key):
    rng = random.Random(11)
    line = lambda: " ".join(f"{rng.random():.9f}" for _ in range(25))
    # Two texts whose hashes end in the same 14 bits: one repeats an earlier document, one is unique.
    hashes = spark.createDataFrame([(line(),) for _ in range(1500)], "text string").withColumn("h", F.expr("xxhash64(text) & 16383"))
    alike = hashes.groupBy("h").agg(F.collect_list("text").alias("texts")).where("size(texts) > 1").first().texts
    first = 1 if key else None
    docs = spark.createDataFrame([(first, "earlier: " + alike[0]), (key, alike[0]), (key, alike[1])], "doc_id long, text string")
    found = sorted((r.n_removed, r.n_bytes) for r in suffix_dedup.remove_repeats(docs).collect())
    assert [n for n, _ in found] == [0, 0, len(alike[0])]
