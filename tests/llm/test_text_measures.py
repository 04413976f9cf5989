"""Quality counts and thresholds, sharding, packing and both tokenizers on small rows."""

from __future__ import annotations

import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoppulse.llm import packing, quality_rules, sentencepieces, sharding, suffix_dedup
from shoppulse.llm.text_arrays import slices, texts_of

WORD = r"[^\x20\x09-\x0D]+"
TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "a b c a b c a b c",
    "same line\nsame line\n\n\nother | line <x>\nsame line",
    "naïve café 漢字 ▁mark\r\nend",
    "a\x85b c　d",
    "x" * 5000,
    "don't 'tis I'll ... 12,345.67 %%%a a%%% == ==",
    "the the  the   the\n\n b \n c",
    "word " * 3000,
]


def expected_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def documents(spark, texts, extra: bool = False):
    rows = [(i, text, "en" if i % 2 else None) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.selectExpr("*", "1 AS shard", "'x' AS slot", "'y' AS ids", "'z' AS n_words") if extra else docs


def test_counts_match_a_plain_count(spark):
    found = quality_rules.text_counts(documents(spark, TEXTS), ["doc_id"]).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == {i: expected_counts(t) for i, t in enumerate(TEXTS)}


def test_cutoffs_keep_good_documents(spark):
    # Made-up texts: good ones are plain, bad ones carry marks after each word.
    good = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(1500)]
    bad = [" ".join(f"w{i}x{k}%%%" for k in range(60)) for i in range(200)]
    rows = [(i, t, "en") for i, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 1500)) for i in range(1700)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").collect()}
    assert kept == set(range(1500))
    # Too few labels prove nothing, so nothing more is rejected.
    few = quality_rules.judge(docs, labels.where("doc_id % 50 = 0"))
    assert few.where("NOT kept").count() == 0


def test_languages_with_few_labels_get_cutoffs(spark):
    # Made-up texts: one language has labels enough for itself, twenty rare ones only together; one has none.
    langs = ["de"] * 300 + [f"r{i % 20}" for i in range(300)] + ["none"] * 10
    rows = [(i, " ".join(f"w{i}x{k}" + "%%%" * (i % 10 == 0) for k in range(60)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0)) for i in range(600)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").collect()}
    # Nothing is known of the language without labels, so it keeps all.
    assert kept == {i for i in range(len(rows)) if i % 10 or i >= 600}


def test_own_labels_overrule_the_pooled_cutoff(spark):
    # Made-up texts: in rare languages marks mean a bad text, but "odd" writes them in good texts too.
    langs = [f"r{i % 20}" for i in range(600)] + ["odd"] * 3
    marked = lambda i: i % 10 == 0 or i >= 600
    rows = [(i, " ".join(f"w{i}x{k}" + "%%%" * marked(i) for k in range(60)), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 > 0 or i >= 600)) for i in range(603)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(603) if i % 10 or i >= 600}


def test_judge_handles_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(0, None), (None, 1), (4, 1)], "doc_id long, quality int")
    docs = documents(spark, TEXTS + [None], extra=True)
    found = quality_rules.judge(docs, labels).collect()
    assert len(found) == len(TEXTS) + 1
    assert all(not r.kept for r in found if r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def test_binomial_tail():
    assert quality_rules.binomial_tail(0, 10, 0.1) == pytest.approx(0.9**10)
    assert quality_rules.binomial_tail(10, 10, 0.3) == pytest.approx(1)


@pytest.mark.parametrize("n_shards", [1, 3, 16])
def test_shards_are_exact_and_gapless(spark, n_shards):
    docs = documents(spark, [*TEXTS, *TEXTS, None], extra=True).repartition(5)
    rows = sharding.shard(docs, n_shards, seed=4).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(n_shards)]
    assert sum(sizes) == len(rows) == 2 * len(TEXTS) + 1
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert sorted(r.doc_id for r in rows) == list(range(len(rows)))
    assert sharding.shard(docs.limit(0), n_shards).count() == 0


def test_every_row_reaches_every_shard_equally_often():
    hits = np.zeros((12, 3))
    for seed in range(3000):
        matrix = sharding.Matrix([5, 0, 7], 3, seed)
        for part, (low, high) in enumerate([(0, 5), (5, 5), (5, 12)]):
            own, _ = matrix.row(part)
            assert own.sum() == high - low
            if high > low:
                rank = sharding.permute(np.arange(high - low), high - low, seed * 7 + part)
                hits[np.arange(low, high), np.searchsorted(np.cumsum(own), rank, "right")] += 1
    assert abs(hits / 3000 - 1 / 3).max() < 0.06


def test_draws_from_large_tables_are_exact():
    rng = np.random.default_rng(8)
    rare = [sharding.draw(rng, np.array([10**7, 2 * 10**9]), 100)[0] for _ in range(4000)]
    assert abs(np.mean(np.array(rare) == 0) - (200 / 201) ** 100) < 0.03
    even = np.array([sharding.draw(rng, np.array([10**9] * 3), 15 * 10**8) for _ in range(300)])
    assert (even.sum(1) == 15 * 10**8).all()
    # Variance of a hypergeometric count: take * share * (1 - share) * (rows not taken) / (rows - 1).
    assert abs(even.std(0) / (15e8 * 2 / 9 / 2) ** 0.5 - 1).max() < 0.2
    assert sharding.draw(rng, np.array([10**9, 0, 10**9]), 2 * 10**9).tolist() == [10**9, 0, 10**9]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_one_to_one(size):
    assert sorted(sharding.permute(np.arange(size), size, 9)) == list(range(size))


def test_windows_stay_within_capacity():
    sizes = np.random.default_rng(0).integers(1, 513, 4000)
    window = packing.pack(sizes)
    load = np.bincount(window, sizes)
    assert load.max() <= packing.SEQUENCE
    assert load.sum() > 0.98 * packing.SEQUENCE * len(load)
    assert packing.pack(np.array([2048, 2048, 1])).tolist().count(0) == 1


def test_packed_tokens_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.packed_tokens(documents(spark, TEXTS, extra=True), path).collect()
    documents_seen, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents_seen[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS):
        found = sorted(documents_seen[i])
        ids = [token for _, part, _ in found for token in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END]
        assert {total for _, _, total in found} == {len(ids)}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE


def test_segments_do_not_change_tokens():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    rng = np.random.default_rng(1)
    signs = list("ab the's in\n\t  éß.,'12漢<|> 　\r%")
    texts = ["".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(3000)] + ["x<|endoftext|>y"]
    ids, size = packing.Encoder(model).encode(texts_of(pa.array(texts)))
    bounds = np.concatenate([[0], np.cumsum(size)])
    found = [ids[a : b - 1].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [e.ids for e in Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)]


def test_sentencepiece_matches_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(2)
    pieces = [library.id_to_piece(int(i)).replace("▁", " ") for i in rng.integers(259, 32000, 4000)]
    texts = TEXTS + ["".join(rng.choice(pieces, rng.integers(1, 12))) for _ in range(3000)]
    rows = sentencepieces.encode_texts(documents(spark, texts, extra=True), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids)


def test_long_runs_of_one_character_match_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        vocab = sentencepieces.vocabulary(file.read())
    library = SentencePieceProcessor(model_file=path)
    texts = [" " * 1_000_000]
    for char in " -=a.#─é":
        for n in (511, 513, 700, 1501):
            texts += [char * n, "ab" + char * n + "the", char + " " + char * n + " x" + char * 900]
    ids, bounds = vocab.encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text, add_bos=True, add_eos=True), (text[:3], len(text))


@pytest.mark.xfail(reason="some arbitrary runs of byte pieces, which encoding never makes, decode differently")
def test_decoding_any_ids_matches_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        vocab = sentencepieces.vocabulary(file.read())
    library = SentencePieceProcessor(model_file=path)
    rng = np.random.default_rng(3)
    runs = [rng.integers(0, high, rng.integers(0, 9)).tolist() for high in (262, 32000) for _ in range(1000)]
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int64)
    found = vocab.decode(np.array([i for r in runs for i in r], np.uint32), offsets).to_pylist()
    assert found == [library.decode(r) for r in runs]


def test_a_large_batch_of_texts_takes_little_memory():
    text = " ".join(f"word{i}" for i in range(2000))
    batch = pa.RecordBatch.from_pydict({"text": [text] * 500, "id": list(range(500)), "tag": [0] * 500})

    def peak(work) -> float:
        tracemalloc.start()
        for _ in work:
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most / batch.nbytes

    # Arrays for the whole batch would be over ten times its size.
    assert peak(quality_rules.measure(texts_of(part["text"])) for part in slices(iter([batch]), "text")) < 5
    assert peak(suffix_dedup.find_runs(iter([batch]))) < 15
