"""Corpus operators on small tables, against plain restatements of what they compute.

All texts, turns and pages here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm import conversations, decontamination, exact_dedup, language, likelihood, packing, quality
from tallyframe.llm import similar_documents, tokens, warc
from tallyframe.llm.common import fold_of, join_common
from tallyframe.llm.components import connected_components
from tallyframe.llm.encoding import TextEncoder, read_tokenizer
from tallyframe.session import fresh_subdir

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean".split()
SCHEMA = "doc_id long, text string, score string, row string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + str(rnd.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd rows: null and empty texts, a null id, repeated rows, a long text, clashing column names."""
    long = prose(1, 9000)
    rows = [(1, "Amber birch, cedar."), (2, None), (3, ""), (4, " \t\n"), (None, "no id here"), (5, long)]
    rows += [(6, prose(2, 60)), (6, prose(2, 60)), (7, prose(2, 60) + " end"), (8, prose(2, 60).replace(" ", "  "))]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_gives_the_ids_of_the_whole_text():
    definition = read_tokenizer(None, "byte_bpe_50k.json")
    whole, encoder, rnd = Tokenizer.from_str(definition), TextEncoder(definition), random.Random(3)
    texts = ["".join(rnd.choice(" \n\t ab1é.,'s\x1c\x85ßZ²") for _ in range(rnd.randrange(30))) for _ in range(3000)]
    texts += ["a <|endoftext|> b", "<|endoftext|>", "a<|endoftext|><|endoftext|>  b\n", "a <|endoftext| > b"]
    assert 50256 in whole.encode(texts[-4], add_special_tokens=False).ids
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_table_round_trip(spark, documents, empty):
    definition = read_tokenizer(None, "byte_bpe_50k.json")
    path = fresh_subdir(spark, "tokens")
    tokens.write_tokens(documents, path, definition, end_id=2)
    rows = tokens.read_tokens(spark, path).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    whole, before = Tokenizer.from_str(definition), 0
    texts = {(r["doc_id"]): r["text"] for r in documents.collect()}
    for row in rows:
        assert row["start"] == before and row["n_tokens"] == len(row["tokens"])
        assert row["tokens"] == [*whole.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        before += row["n_tokens"]
    path = fresh_subdir(spark, "tokens")
    tokens.write_tokens(empty, path, definition, end_id=2)
    assert tokens.read_tokens(spark, path).count() == 0


def test_packing_fills_sequences_without_gaps(spark, documents, empty):
    definition = read_tokenizer(None, "byte_bpe_50k.json")
    rows = packing.pack_documents(documents, definition, capacity=256, keep_ids=True).collect()
    sequences, of = defaultdict(list), defaultdict(list)
    for row in rows:
        assert len(row["ids"]) == row["length"]
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        of[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert all(n == 256 for piece, _, n in of[5] if piece)
    assert len(of[6]) == 2 * len(of[7]) or len(of[6]) >= 2
    assert packing.pack_documents(empty, definition).count() == 0


def test_sum_of_squares_packing_is_close_to_the_least_number():
    rnd = random.Random(5)
    lengths = [rnd.randrange(1, 500) for _ in range(5000)]
    sequences, _ = packing.sum_of_squares_packing(lengths, 1000)
    assert len(set(sequences.tolist())) <= 1.01 * sum(lengths) / 1000


def test_exact_dedup_keeps_one_of_each_text(spark, documents, empty):
    kept = exact_dedup.unique_documents(documents)
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 7, 8]
    assert exact_dedup.unique_documents(empty).count() == 0


def test_digest_index_knows_earlier_batches(spark, documents):
    path = fresh_subdir(spark, "index")
    assert exact_dedup.unique_documents(documents, index_path=path).count() == 6
    more = documents.union(spark.createDataFrame([(9, "a new text", "x", "y")], SCHEMA))
    assert [r["doc_id"] for r in exact_dedup.unique_documents(more, index_path=path).collect()] == [9]


def test_document_copies_equal_their_sql(spark, data_root):
    import duckdb

    folder = os.path.join(data_root, "sf0.01")
    documents = f"read_parquet('{folder}/documents.parquet')"
    expected = duckdb.sql(exact_dedup.DOCUMENT_COPIES_SQL.replace("FROM documents", f"FROM {documents}")).fetchall()
    found = [tuple(row) for row in exact_dedup.document_copies(spark, folder).collect()]
    assert sorted(found) == sorted(expected)


def test_chat_texts_leave_out_prefixes(spark):
    talk = [("user", "hello"), ("assistant", "good day"), ("user", "bye")]
    rows = [(1, k, *t) for k, t in enumerate(talk[:2])] + [(c, k, *t) for c in (2, 3) for k, t in enumerate(talk)]
    rows += [(4, 0, "user", "hullo"), (4, 0, "user", "hullo"), (5, None, None, None), (None, 0, "user", "no id")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in conversations.chat_texts(turns, "<", ">").collect()}
    assert set(found) == {2, 4, 5, None}
    assert found[2]["text"] == "<user\nhello>\n<assistant\ngood day>\n<user\nbye>\n"
    assert (found[2]["n_turns"], found[2]["copies"], found[4]["n_turns"]) == (3, 2, 1)
    assert found[5]["text"] == "<unknown\n>\n"
    assert conversations.chat_texts(turns.limit(0)).count() == 0


@pytest.mark.parametrize("limits", [{"turns_per_row": 50}, {"bytes_per_row": 1000}])
def test_an_id_shared_by_many_chats_makes_many_rows(spark, limits):
    # Made-up turns; all but one chat lack an id, and their turn numbers repeat.
    said = [(k % 3, f"r{k % 2}", f"said {k:04}") for k in range(1200)]
    rows = [(None, *t) for t in said + said[:100]] + [(1, 0, "user", "hello")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = conversations.chat_texts(turns, "<", ">", **limits).orderBy("conv_id", "part").collect()
    parts = [r["text"] for r in found if r["conv_id"] is None]
    assert "".join(parts) == "".join(f"<{role}\n{text}>\n" for _, role, text in sorted(said))
    assert len(parts) >= 14 and max(text.count("<") for text in parts) <= 100
    assert {r["n_turns"] for r in found} == {1200, 1} and found[-1]["text"] == "<user\nhello>\n"
    assert [(r["part"], r["parts"]) for r in found] == [(k, len(parts)) for k in range(len(parts))] + [(0, 1)]


def test_texts_keep_one_order_however_a_conversation_is_split(spark):
    # Made-up turns of one number: texts that differ only late, and one far longer than a row's limit.
    texts = ["a" * 300 + str(k) for k in range(12)] + ["b" * 9000, "c", "", None]
    rows = [(c, t, "user", text) for c in (1, None) for t in (c, 0) for text in texts[c or 0 :]]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumns({"part": F.lit("x"), "parts": F.lit(7), "head": F.lit(None), "hash": F.lit(True)})
    whole = {r["conv_id"]: r for r in conversations.chat_texts(turns, "<", ">").collect()}
    split = conversations.chat_texts(turns, "<", ">", bytes_per_row=1000).orderBy("part").collect()
    assert set(whole) == {1, None} and {r["parts"] for r in whole.values()} == {1}
    for conv, row in whole.items():
        parts = [r for r in split if r["conv_id"] == conv]
        assert [r["part"] for r in parts] == list(range(parts[0]["parts"])) and len(parts) > 2
        assert "".join(r["text"] for r in parts) == row["text"]


def _hits(text, items, size):
    """Hit words and items found, window by window."""
    split = lambda x: (x or "").encode().translate(decontamination.TO_WORDS).split()
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        theirs = split(passage)
        n = min(size, len(theirs))
        for k in range(len(theirs) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at : at + n] == theirs[k : k + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 40])
def test_benchmark_hits_equal_a_plain_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    items = [(1, prose(2, 60)[50:300]), (2, "CEDAR"), (3, None), (4, ""), (5, prose(1, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = documents.where("doc_id is null or doc_id != 5")
    for row in decontamination.benchmark_hits(texts, benchmark, window=5).collect():
        assert (row["n_words"], row["n_hit"], row["items"]) == _hits(row["document"]["text"], items, 5)
    kept = decontamination.without_benchmark(documents, benchmark, window=5)
    assert kept.columns == documents.columns and {r["doc_id"] for r in kept.collect()} == {None, 2, 3, 4, 5}
    cut = decontamination.without_benchmark(documents, benchmark, remove="spans", window=5)
    assert {r["doc_id"]: r["text"] for r in cut.collect()}[1] == "Amber birch, ."
    assert decontamination.without_benchmark(documents, benchmark.limit(0)).count() == documents.count()


def test_archives_round_trip(spark):
    big = "<p>made up</p>" * 100
    rows = [(1, "http://a.test/ü\n", big), (2, None, big), (3, "http://c.test", "small"), (4, "u", "small"), (5, "v", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    archives = warc.write_archives(warc.with_originals(pages), fresh_subdir(spark, "warc"))
    found = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert all(r["valid"] for r in found.values()) and len(found) == 5
    assert found["urn:page:1"]["refers_to"] == "urn:page:2" and found["urn:page:1"]["payload"] is None
    for page_id, _, html in rows:
        record = found[f"urn:page:{page_id}"]
        assert record["payload_digest"] == hashlib.sha1((html or "").encode()).hexdigest()
        assert record["payload_bytes"] == len(html or "")
    assert warc.read_archives(warc.write_archives(warc.with_originals(pages.limit(0)), fresh_subdir(spark, "warc"))).count() == 0


def test_damaged_archives_are_reported():
    record = warc.format_record("urn:page:1", "http://a.test", b"payload", None, "2024-01-01T00:00:00Z")
    members = gzip.compress(record) * 2
    assert [x for _, x in warc.read_members(io.BytesIO(members))] == [record, record]
    assert [x for _, x in warc.read_members(io.BytesIO(members[:-5]))] == [record, None]
    assert warc.parse_record(record)["valid"] and not warc.parse_record(record.replace(b"payload", b"paYload"))["valid"]


def test_connected_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (40, 40)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(21)} | {30: 30, 31: 30}


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 60)])
def test_similar_groups_lose_no_link(spark, words, percent, monkeypatch):
    rnd, rows = random.Random(words), [(900, None), (901, ""), (902, " "), (903, "One two"), (904, "one TWO")]
    for k in range(160):
        text = prose(k // 8, 20 + 13 * (k // 8)).split()
        for _ in range(rnd.randrange(1 + len(text) // 25)):
            text[rnd.randrange(len(text))] = "edit" + str(rnd.randrange(1000))
        rows.append((k, " ".join(text)))
    sets = {}
    for k, text in rows:
        split = (text or "").lower().split()
        n = min(words, len(split))
        sets[k] = {tuple(split[a : a + n]) for a in range(len(split) - n + 1)} if n else set()
    least = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[k]] == least[k] for k in sets):
            break
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    # The second limit deals groups into blocks.
    for most in (similar_documents.GROUP_SHINGLES, 2000) if words == 4 else (2000,):
        monkeypatch.setattr(similar_documents, "GROUP_SHINGLES", most)
        found = similar_documents.similar_groups(documents, words, percent).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
            k: (len(sets[k]), least[k]) for k in sets
        }
        # Many ranges of signatures, gathered in many turns, and several readings of the texts.
        monkeypatch.setattr(similar_documents, "GATHERED_SIGNATURES", 500)
        monkeypatch.setattr(similar_documents, "RANGE_SHINGLES", 1000)
        monkeypatch.setattr(similar_documents, "SETS_A_READING", 40)
    assert similar_documents.similar_groups(documents.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [33, 49, 101])
def test_similar_groups_refuse_thresholds_that_could_lose_links(spark, percent):
    with pytest.raises(ValueError):
        similar_documents.similar_groups(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), 1, percent)


@pytest.mark.parametrize("percent", [85, 80, 60])
def test_unrelated_sets_share_no_signature(percent):
    rnd, seen = np.random.default_rng(percent), set()
    for size in [*range(1, 60), *range(100, 3000, 50)] * 3:
        hashes = np.unique(rnd.integers(0, 1 << 64, size, dtype=np.uint64))
        found = set(similar_documents.signatures(hashes, np.zeros(0, np.uint64), percent).tolist())
        assert found and not found & seen
        seen |= found


@pytest.mark.parametrize("percent", [85, 80, 60])
def test_similar_sets_share_one_of_few_signatures(percent):
    rnd, none = np.random.default_rng(percent), np.zeros(0, np.uint64)
    for size in [*range(2, 80), *range(100, 1500, 45)] * 3:
        hashes = rnd.permutation(np.unique(rnd.integers(0, 1 << 64, 2 * size, dtype=np.uint64)))
        # Taking elements away, adding some, or both, down to the threshold.
        shared = -(-percent * size // 100)
        for other in (hashes[:shared], np.append(hashes[:size], hashes[size : size + size * (100 - percent) // percent])):
            found = [set(similar_documents.signatures(np.sort(x), none, percent).tolist()) for x in (hashes[:size], other)]
            assert found[0] & found[1]
        changed = size * (100 - percent) // (100 + percent)
        other = np.append(hashes[changed:size], hashes[size : size + changed])
        assert found[0] & set(similar_documents.signatures(np.sort(other), none, percent).tolist())
        if percent == 80 and size >= 100:
            assert len(found[0]) < 0.56 * size


def test_provisional_links_take_little_room_and_join_shared_signatures():
    rnd = np.random.default_rng(5)
    signed = np.sort(rnd.integers(0, 1 << 40, 1000, dtype=np.uint64))
    assert len(similar_documents._packed(signed)) == 5000
    assert (similar_documents._unpacked(similar_documents._packed(signed)) == signed).all()
    keys, sets = np.array([7, 5, 7, 5, 9], np.uint64), np.array([4, 3, 2, 3, 1], np.uint64)
    distinct, least, links = similar_documents._joined_by_signature(keys, sets)
    assert (distinct.tolist(), least.tolist(), links.to_pylist()) == ([5, 7, 9], [3, 2, 1], [{"a": 4, "b": 2}])


def test_lattice_sums_over_all_segmentations():
    pieces = [(b"a", False), (b"b", False), (b"ab", False), (b"a", True), (b"b", True), (b"ab", True)]
    lattice = likelihood.Lattice.of(pieces)
    p = dict(zip(pieces, np.exp(lattice.scores)))
    word = np.frombuffer(b"aab", np.uint8).reshape(1, -1)
    a, b, ab = (b"a", False), (b"b", True), (b"ab", True)
    assert np.exp(lattice.word_scores(word))[0] == pytest.approx(p[a] * p[a] * p[b] + p[a] * p[ab])
    assert lattice.expected(word)[pieces.index(a)] >= 1


def test_the_longest_pieces_of_the_vocabulary_are_used():
    pieces = likelihood.vocabulary_pieces(read_tokenizer(None, "word_bpe_49k.json"))
    piece, ends = max((x for x in pieces if x[1]), key=lambda x: len(x[0]))
    assert len(piece) > 16 and max(len(x) for x, _ in pieces) == 32
    lattice = likelihood.Lattice.of(pieces)
    expected = lattice.expected(np.frombuffer(piece, np.uint8).reshape(1, -1))
    assert expected[pieces.index((piece, ends))] > 0.5


def test_a_long_word_never_seen_scores_as_its_lattice_alone():
    definition = read_tokenizer(None, "word_bpe_49k.json")
    lattice = likelihood.Lattice.of(likelihood.vocabulary_pieces(definition))
    word = np.frombuffer(("語" * 500 + "q7" * 250).encode(), np.uint8).reshape(1, -1)
    shares = likelihood.TokenShares(tokens=110, distinct=50, texts=10, once=20)
    alone = lattice.word_scores(word)
    assert word.shape[1] == 2000 and alone[0] / np.log(10) < -1000
    expected = (alone + np.log(0.2) + np.log(1 - shares.end_share)) / np.log(10)
    assert shares.word(np.array([0]), alone) == pytest.approx(expected)


def test_likelihood_of_odd_texts(spark, documents, empty):
    definition = read_tokenizer(None, "word_bpe_49k.json")
    rows = likelihood.text_likelihoods(documents, F.col("doc_id") == 5, definition).collect()
    assert len(rows) == documents.count() and all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    assert {r["train_tokens"] for r in rows} == {9001}
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (2, 3, 4)} == {1}
    assert likelihood.text_likelihoods(empty, F.lit(True), definition).count() == 0
    assert likelihood.text_likelihoods(documents, F.lit(False), definition).count() == documents.count()


def test_word_scores_equal_a_plain_count(spark, documents):
    definition = read_tokenizer(None, "word_bpe_49k.json")
    found = likelihood.text_likelihoods(documents, F.col("doc_id").isin(1, 5, 6), definition).collect()
    words = lambda text: re.findall("[^ \\t-\\r]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")) + [None]
    texts = [(row["doc_id"], row["text"]) for row in documents.collect()]
    counts = Counter(word for key, text in texts if key in (1, 5, 6) for word in words(text))
    size = counts.total() + len(counts) + 1
    plain = [
        (len(words(text)), sum(word in counts for word in words(text)), sum(math.log10((counts[word] + 1) / size) for word in words(text)))
        for _, text in texts
    ]
    assert {row["train_tokens"] for row in found} == {counts.total()}
    assert sorted((r["n_tokens"], r["n_known"]) for r in found) == sorted(x[:2] for x in plain)
    assert sorted(r["base_score"] for r in found) == pytest.approx(sorted(x[2] for x in plain))
    # The arcs of whole words only add to what the pieces give, but for the share they take from them.
    assert all(np.isfinite(r["lattice_score"]) and r["lattice_score"] <= -0.1 for r in found)
    assert all(r["score"] > r["lattice_score"] for r in found if r["doc_id"] in (1, 5, 6))


def test_languages_are_told_apart_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    true = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(true, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_rare_language_is_learned(spark):
    # Made-up texts: one language in ten thousand rows has three texts, in letters of its own.
    rows = [(k, "en", prose(k, 4)) for k in range(10_000)] + [(k, "xx", f"жук {w} щит") for k, w in enumerate("абв")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"), sample=50)
    assert set(model.languages) == {"en", "xx"}
    assert model.predict(["щит жук", prose(1, 9)])[0] == ["xx", "en"]


def test_language_of_odd_texts(spark, documents, empty):
    for model in (language.fit_languages(documents.withColumn("lang", F.lit("en"))), language.fit_languages(empty.withColumn("lang", F.lit("en")))):
        found = {r["document"]["doc_id"]: r["lang_pred"] for r in language.identify_language(documents, model).collect()}
        assert found[2] == found[3] == found[4] == "und"


def test_quality_rules_hold_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.97


def test_lasso_weights_meet_the_conditions_of_a_minimum():
    rnd = np.random.default_rng(4)
    features = rnd.random((3000, 12)) < 0.4
    labels = (rnd.random(3000) < 1 / (1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1]))).astype(float)
    intercept, weights = quality.lasso_weights(features, labels, 0.01)
    slope = (1 / (1 + np.exp(-(intercept + features @ weights))) - labels) / len(labels)
    assert abs(slope.sum()) < 1e-5
    used = weights != 0
    assert used[:2].all() and not used.all()
    assert np.allclose((slope @ features)[used], -0.01 * np.sign(weights[used]), atol=1e-5)
    assert (np.abs((slope @ features)[~used]) <= 0.01 + 1e-5).all()


def test_quality_filter_agrees_with_the_scores(spark, documents):
    model = quality.RuleModel(-1.0, [(("chars", ">", 100.0), ("letter_share", "<=", 0.9))], [3.0])
    statistics = [c.alias(n) for n, c in quality.text_statistics(F.coalesce("text", F.lit(""))).items()]
    good = documents.select("doc_id", *statistics).where(model.score() > 0.5).select("doc_id")
    kept = quality.good_documents(documents, model, least=0.5)
    found = sorted(r["doc_id"] for r in kept.collect())
    assert found == sorted(r["doc_id"] for r in good.collect()) == [5, 6, 6, 7, 8]


def test_quality_without_two_kinds_of_labels(spark, documents, empty):
    labels = spark.createDataFrame([(1, 1), (2, None), (5, 1)], "doc_id long, quality int")
    names = list(quality.text_statistics(F.lit("")))
    for rows in (documents, empty):
        model = quality.fit_rules(quality.labelled_statistics(rows, labels), names)
        assert not model.rules
    assert quality.good_documents(documents, model, least=0.5).columns == documents.columns


def test_folds_do_not_depend_on_the_type_of_the_key(spark):
    row = spark.range(1).select(fold_of(F.lit(12), 7).alias("a"), fold_of(F.lit("12"), 7).alias("b")).first()
    assert row["a"] == row["b"]


def test_index_survives_other_settings_and_lost_batches(spark):
    texts = spark.range(1000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    path, name = fresh_subdir(spark, "index"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "8")
        assert exact_dedup.unique_documents(texts.where("doc_id < 600"), index_path=path, batch="one").count() == 600
        # The rows of the first batch got lost, so it is given again, in a session with another setting.
        spark.conf.set(name, "4")
        assert exact_dedup.unique_documents(texts.where("doc_id < 600"), index_path=path, batch="one").count() == 600
        assert exact_dedup.unique_documents(texts, index_path=path, batch="two").count() == 400
        assert exact_dedup.unique_documents(texts, index_path=path, batch="three").count() == 0
    finally:
        spark.conf.set(name, before)


def test_common_keys_spread_over_tasks(spark):
    rows = spark.range(0, 6000, 1, 6).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"))
    lookup = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("last"))
    got = join_common(rows, lookup, "key", "copies", often=1000)
    assert got.count() == 6000 and got.where("key = -1").select(F.spark_partition_id()).distinct().count() > 1
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in rows.join(lookup, "key").collect()}


def test_only_letters_make_a_language():
    for text in (None, "", "12 ½ ² ① Ⅷ _", "\u0301"):
        assert language.ngram_counts(text) is None
    # The vowel signs stay within the word, so the word has one stretch of n-grams.
    assert language.ngram_counts("हिन्दी").sum() == 8 + 7 + 6
