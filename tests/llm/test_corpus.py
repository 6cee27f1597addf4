"""Corpus operators against brute force, over small rows made up for the tests."""

import base64
import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from promolake.llm import (byte_pairs, contamination, quality_model, quality_rules, sharding, similar_sets,
                           token_counts, token_files, toxicity)
from promolake.llm.texts import tokenizer_bytes

WORDS = ["stone", "river", "Möwe", "año", "tree", "light", "water", "wind", "42", "été", "salt", "glass", "paper", "night"]
SCHEMA = "doc_id long, text string, start int, n int, name string"  # the last three clash with names used inside


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tied, repeated and very long texts beside near copies."""
    base, passage = prose(1, 300), prose(2, 70)
    near = base.replace("river", "brook", 4)
    return [None, "", " \n\t ", "one two", "One  two", base, base, near, near + " " + prose(3, 12), passage + "\n" + prose(4, 90),
            prose(5, 90) + "\n" + passage, "aé" * 400, prose(6, 60_000), "x" * 1_200_000, "  two   blanks  ", "<|endoftext|> ▁ odd marks"]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(odd_texts(), start=10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, t, 1, 2, "x") for k, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("percent", [80, 50])
def test_similar_texts_equal_brute_force(docs, rows, empty, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {key: key for key in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for a, b in links * 3:
        component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_texts(docs, percent=percent).collect()}
    assert got == {key: (len(s), component[key]) for key, s in sets.items()}
    assert len(set(component.values())) < len(component) - 2
    assert similar_sets.similar_texts(empty).count() == 0


def test_contamination_finds_items_and_leaves_others(spark, docs, rows, empty):
    words = (rows[5][1] or "").split()
    items = spark.createDataFrame([("long", " ".join(words[20:60])), ("short", "Two Blanks"), ("none", "..."), ("null", None),
                                   ("absent", "no such words stand anywhere")], "item_id string, text string")
    got = {r.doc_id: r for r in contamination.contamination(docs, items).collect()}
    copy = got[rows[5][0]]
    assert copy.n_hit == 40 and copy.n_items == 1 and copy.contaminated
    assert copy.items_sha256 == hashlib.sha256(b"long").hexdigest()
    assert got[rows[14][0]].n_hit == 2
    assert [got[k].n_words for k, t in rows[:3]] == [0, 0, 0] and not got[rows[12][0]].contaminated
    assert contamination.contamination(empty, items).count() == 0


def test_contamination_equals_a_word_by_word_search(spark):
    """Few different words, so that windows overlap, repeat and share their rarest terms."""
    rng = random.Random(4)
    vocabulary = ["a", "B", "c", "über", "7"] + [f"w{i}" for i in range(12)]
    items = [(f"i{k}", " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 13, 20])))) for k in range(25)]
    docs = []
    for k in range(150):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60)))]
        if k % 2:
            words = rng.choice(items)[1].split()
            parts.append(", ".join(words[rng.randrange(3):]))
        docs.append((k, "; ".join([*parts, " ".join(rng.choices(vocabulary, k=rng.randrange(200)))])))

    def words_in(text):
        return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    want = {}
    for key, text in docs:
        words, hit, found = words_in(text), set(), set()
        for item, phrase in items:
            terms = words_in(phrase)
            for window in {tuple(terms[i:i + 13]) for i in range(max(1, len(terms) - 12))} - {()}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(item)
        want[key] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                     bool(hit) and 20 * len(hit) >= len(words))
    got = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id string, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want


def test_changed_passages_are_near_matches_only(spark):
    item = "seven grey herons crossed the frozen harbour before dawn while fishermen slept soundly"
    texts = [item, item.replace("the frozen", "a frozen"), item.replace("while", "while all the"), "grey dawn, and seven fishermen", None]
    docs = spark.createDataFrame([(i, t and f"at first {t} and so on") for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in contamination.contamination(docs, spark.createDataFrame([("x", item)], "item_id string, text string")).collect()}
    assert [(got[i].n_items, got[i].n_near_items, got[i].contaminated) for i in range(5)] == [
        (1, 0, True), (0, 1, False), (0, 1, False), (0, 0, False), (0, 0, False)]


def test_frequent_words_come_from_all_texts(spark):
    docs = spark.createDataFrame([(i, "early words " * 3 if i < 50 else "later " * 40) for i in range(100)], "doc_id long, text string")
    assert token_counts.frequent_pieces(docs.repartition(7), "text")[0] == " later"


def test_encodings_equal_the_libraries(spark, docs, rows, tmp_path):
    rows = [*rows, (99, "one" + "\n" * 1_100_000 + "two")]
    docs = spark.createDataFrame([(k, t, 1, 2, "x") for k, t in rows], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    ranks = tokenizer_bytes("byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=table, special_tokens={})
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    # The plain encoding cannot take the longest run of white space.
    exact = {k: plain.encode_ordinary(t or "") if len(t or "") < 1_000_000 else library.encode(t, add_special_tokens=False).ids
             for k, t in rows}
    assert {r.doc_id: r.ids for r in byte_pairs.encode_texts(docs, ranks, with_ids=True).collect()} == exact

    start, want = 0, {}
    for key, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want[key] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    written = token_files.document_digests(docs, tokenizer_bytes("byte_bpe_50k.json"), ranks, str(tmp_path / "tokens"))
    assert {r[0]: tuple(r)[1:] for r in written.collect()} == want

    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    counted = token_counts.count_tokens(docs, tokenizer_bytes("piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.n_tokens for r in counted} == {k: len(pieces.encode(t or "")) for k, t in rows}


def test_workers_drop_the_encoder_with_the_next_job(spark, docs):
    byte_pairs.encode_texts(docs, tokenizer_bytes("byte_bpe_50k.tiktoken")).collect()

    def held(_):
        import gc
        gc.collect()
        yield sum(isinstance(x, byte_pairs.Codec) for x in gc.get_objects())

    assert set(spark.sparkContext.parallelize(range(16), 16).mapPartitions(held).collect()) == {0}


def test_prefixes_survive_appends_and_edits():
    vocabulary = byte_pairs.Vocabulary(byte_pairs.read_ranks(tokenizer_bytes("byte_bpe_50k.tiktoken")))
    prefixes = byte_pairs.Prefixes(vocabulary, b"understand")
    prefixes.append(b"ingly")
    assert prefixes.tokens() == byte_pairs.Prefixes(vocabulary, b"understandingly").tokens()
    prefixes.edit(5, 10, b"writ")
    assert prefixes.tokens() == byte_pairs.Prefixes(vocabulary, b"underwritingly").tokens()


def test_number_coding_is_a_round_trip():
    numbers = np.array([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(numbers) + 1):
        assert token_files.unpack(*token_files.pack(numbers[:n]), n).tolist() == numbers[:n].tolist()


def test_quality_rules(spark, empty):
    good = " ".join(["the", "and"] * 3) + " " + prose(7, 60)
    rows = [(1, None), (2, "a b c " * 40), (3, good), (4, good + " ###" * 80)]
    got = {r.doc_id: r for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].kept for k in (1, 2, 3, 4)] == [False, False, True, False]
    assert got[2].n_repeat_words == 120 and got[2].base_failed and got[1].n_words == 0
    assert quality_rules.apply_rules(empty).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark, empty):
    rows = spark.range(3000).selectExpr("id as doc_id", "repeat('x', cast(id % 7 as int)) as text")
    placed = sharding.place_documents(rows, 24).collect()
    slots = collections.defaultdict(list)
    for row in placed:
        assert row.grown_shard in (row.shard, 24)
        slots[row.shard].append(row.slot)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place_documents(empty, 24).count() == 0


@pytest.mark.parametrize("score, label, mark", [(toxicity.score_toxicity, "toxic", "vilewretch"), (quality_model.score_quality, "quality", "### $$$ ***")])
def test_learned_scores_hold_on_unseen_documents(spark, empty, score, label, mark):
    # The marked texts are made up for the test.
    rows = [(i, prose(i, 80) + (". " + " ".join([mark] * 12) if i % 3 == 0 else "") + ". " + prose(-i, 20)) for i in range(900)]
    docs = spark.createDataFrame([(*row, "x") for row in [*rows, (900, None), (901, "")]], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], f"doc_id long, {label} int")
    got = score(docs, labels).collect()
    held = [(r.predicted, int(r.doc_id % 3 == 0)) for r in got if r.held_out and r.doc_id < 900]
    assert len(got) == 902 and all(0 <= r.score <= 1 for r in got)
    assert sum(a == b for a, b in held) > 0.95 * len(held)
    assert score(empty, labels).count() == 0 and score(docs, labels.limit(0)).count() == 902


def test_many_near_misses_are_told_from_links(spark):
    """Copies of one text with more and more changed words: some link to a few others only."""
    rng, base = random.Random(8), prose(50, 120).split()
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(1, 7)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for _, t in rows]
    component = list(range(len(rows)))
    links = [(a, b) for a in range(150) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = similar_sets.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(found)] == component
    assert 1 < len(set(component)) < 100


def test_pipeline_keeps_one_copy_whatever_the_ids(spark, tmp_path):
    once, twice, unnamed, item = ("the and " * 3 + prose(seed, 80) for seed in range(20, 24))
    rows = [(1, once), (2, twice), (2, twice), (None, unnamed), (None, unnamed), (None, item), (3, unnamed + " end")]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t)) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {(r.doc_id, r.decoded_sha256) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {(k, hashlib.sha256(t.encode()).hexdigest()) for k, t in [(1, once), (2, twice), (3, unnamed + " end")]}
    unnumbered = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r.text for r in unnumbered.collect()) == sorted([once, twice, item, unnamed + " end"])
