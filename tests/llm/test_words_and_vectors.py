"""Byte-pair ids, source comparison and hard negatives against plain restatements.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import byte_pairs, hard_negatives, source_audit

RANKS = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def codec():
    return byte_pairs.BytePairCodec(byte_pairs.read_ranks(None, RANKS))


def test_long_texts_get_the_ids_of_the_text_in_one_piece(codec, monkeypatch):
    rnd = random.Random(4)
    pieces = [" ", "\n", "\t", "  \n", "ab", "don't", "'s", "é", "中文", "12", "!'", "²", "\x1c", " ", "é", "ß", "🙂"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(80))) for _ in range(3000)]
    plain = [codec._encoding.encode_ordinary(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "STRETCH", 7)
    monkeypatch.setattr(byte_pairs, "LONG_BLANK", 3)
    monkeypatch.setattr(byte_pairs, "_BLANKS", byte_pairs.regex.compile(r"\p{White_Space}{3,}+"))
    for text, ids in zip(texts, plain):
        assert codec.encode(text) == ids, repr(text)
        assert codec.decode(ids) == text.encode()


def test_very_long_blanks_and_words(codec):
    blanks = " " * 1_200_000
    for text in (blanks, "a" + blanks, "a" + blanks + "b c", "x" * 300_000, "\n" * 20_000 + "a"):
        assert codec.decode(codec.encode(text)) == text.encode()
    # Of blanks before a word, the last one belongs to the word.
    assert codec.encode(blanks + "b")[-1:] == codec.encode(" b")


def test_documents_are_encoded_and_decoded(spark, codec):
    rows = [(1, "Amber <|endoftext|> birch."), (2, None), (3, ""), (None, "no id"), (4, "same"), (4, "same")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    ranks = byte_pairs.read_ranks(None, RANKS)
    got = byte_pairs.decode_documents(byte_pairs.encode_documents(documents, ranks), ranks).collect()
    want = [(k, tuple(codec._encoding.encode_ordinary(t or "")), (t or "").encode()) for k, t in rows]
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == Counter(want)
    assert byte_pairs.encode_documents(documents.where("doc_id = 9"), ranks).count() == 0


def plain_audit(rows, least=3, top=200):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    used, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        used[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang in {lang for lang, _ in used}:
        terms = [t for t, n in held[lang].items() if n >= least]
        counts = {s: [used[g, s][t] for t in terms] for g, s in used if g == lang}

        def shares(numbers):
            return [1 + 10**9 * (n + 1) // (sum(numbers) + len(terms)) for n in numbers]

        def apart(p, q):
            return (p - q) ** 2 // q

        p = {s: shares(c) for s, c in counts.items()}
        q = shares([sum(c) for c in zip(*counts.values())])
        for s in counts:
            pairs = sorted((-sum(map(apart, p[s], p[o])), o.encode()) for o in counts if o != s)
            words = sorted((-apart(a, b), t.encode()) for t, a, b, n in zip(terms, p[s], q, counts[s]) if n and a > b)[:top]
            for part, found in (("pair", pairs), ("term", words)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_sources_are_compared_exactly(spark, digest_bits):
    rnd = random.Random(8)
    words = [w + e for w in ("Amber", "birch", "cédar", "delta", "中文", "ember") for e in ("", "a", "b", "ly", "é")]
    rows = [
        (rnd.choice(["en", "en", "de", None]), rnd.choice(["s1", "s1", "s2", "s3", None]), " ".join(rnd.choices(words, k=rnd.randrange(12))))
        for _ in range(150)
    ]
    # A very long text, texts without words, a source and a language without any, and repeated rows.
    rows += [("en", "s2", "amber, " * 30_000), ("en", "s9", "12 !"), ("xx", "s1", None), ("xx", "s2", ""), ("de", "s1", None)] + rows[:10]
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, count int")
    got = [tuple(r) for r in source_audit.audit_sources(documents.repartition(5), top_terms=7, digest_bits=digest_bits).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(rows, top=7)
    assert source_audit.audit_sources(documents.where("count = 2")).count() == 0


def test_shares_stay_exact_beyond_64_bits(spark):
    row = spark.range(1).select(source_audit.share(F.lit(4 * 10**12), F.lit(9 * 10**12), F.lit(7)).alias("p")).first()
    assert row.p == 1 + 10**9 * (4 * 10**12 + 1) // (9 * 10**12 + 7)


def plain_negatives(rows, positives, negatives):
    """All pairs of small made-up rows, with Python's whole numbers."""
    rows = [
        (i, label, [math.floor(256 * x) for x in v], anchor)
        for i, label, v, anchor in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = set()
    for i, label, v, anchor in rows:
        if anchor:
            scored = sorted((-sum(map(int.__mul__, v, w)), j, other) for j, other, w, _ in rows if j != i)
            for s, j, _ in [x for x in scored if x[2] == label][:positives]:
                fits = [(-t, k) for t, k, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
                out |= {(i, j, n, k, -s, t) for n, (t, k) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("scale", [1.0, 3000.0, 60_000.0])
def test_hard_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 40)
    rng = np.random.default_rng(6)
    rows = []
    for k in range(600):
        # A third of the rows are one vector, so scores tie; some vectors are close to one of a few directions.
        v = np.eye(6)[0] if k % 3 == 0 else np.eye(6)[k % 4] + rng.normal(0, 0.4, 6)
        rows.append((k, int(rng.integers(0, 3)), (v * scale).tolist(), k % 6 == 0))
    odd = [(None, [1.0] * 6), (1, None), (1, [1.0, None]), (1, [math.nan] * 6), (1, [math.inf] * 6), (1, [0.0] * 6), (0, []), (2, [scale, scale])]
    rows += [(700 + k, label, v, True) for k, (label, v) in enumerate(odd)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<double>, anchor boolean, rank string")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, positives=3, negatives=4).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, 3, 4) and got
    assert hard_negatives.mine_hard_negatives(vectors.where("id < 0")).count() == 0


def test_walks_end_early_when_vectors_gather():
    rng = np.random.default_rng(2)
    centres = np.eye(8)[:4] * 256
    rows = np.rint(np.concatenate([c + rng.normal(0, 5, (2000, 8)) for c in centres]))
    anchors = rows[::400]
    state = hard_negatives.AnchorSearch(
        np.arange(0, 8000, 400), np.zeros(20, int), anchors, hard_negatives.cluster_directions(centres),
        np.arange(20), np.full(20, hard_negatives.NOTHING), np.full(20, -hard_negatives.NOTHING), 5, True,
    )
    compared = []
    compare = state._compare
    state._compare = lambda queries, ids, *rest: compared.append(len(queries) * len(ids)) or compare(queries, ids, *rest)
    state.search(np.arange(8000), np.zeros(8000, int), rows)
    scores = anchors @ rows.T
    scores[np.arange(20), np.arange(0, 8000, 400)] = -1e18
    assert (state.scores == -np.sort(-scores, axis=1)[:, :5]).all() and sum(compared) < 20 * 8000 / 2
