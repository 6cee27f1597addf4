"""Phrases, vector codes and repeated lines against brute force, over small rows made up for the tests."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from promolake.llm import phrases, repeated_lines, vector_codes
from promolake.llm.cuckoo import CuckooFilter, filter_of


def chatter(seed: int, n: int) -> str:
    rng = random.Random(seed)
    some = ["New", "york", "city", "hall", "the", "Möwe", "a\tb", "red. tape", "in", "\n", "of", "York,", "new york city hall", "x;y"]
    return " ".join(rng.choice(some) for _ in range(n))


@pytest.fixture(scope="module")
def talks():
    rows = [(i, chatter(i, 40 + i), ("en", "fr", None)[i % 3]) for i in range(60)]
    return [*rows, (60, None, "en"), (61, "", "de"), (62, "w" * 300_000 + " end", "en"), (63, " \t ", None), (0, chatter(0, 40), "en")]


def brute_collocations(rows, least, top):
    counts, words = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                counts.update((lang, tuple(found[i:i + k])) for i in range(len(found) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    out = collections.defaultdict(list)
    for (lang, run), a in candidates.items():
        cuts = [(2_000_000 * a // (counts[lang, run[:k]] + counts[lang, run[k:]]), k) for k in range(1, len(run))]
        score, k = min(cuts)
        around = [b for (of, other), b in candidates.items() if of == lang and len(other) > len(run)
                  and any(other[i:i + len(run)] == run for i in range(len(other)))]
        if not any(100 * b >= 80 * a for b in around):
            out[lang].append((-score, -a, " ".join(run).encode(), counts[lang, run[:k]], counts[lang, run[k:]]))
    return {(lang, rank): (name.decode(), -a, left, right, words[lang], -score)
            for lang, found in out.items() for rank, (score, a, name, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("ranked", [phrases.RANKED, 4])
def test_collocations_equal_brute_force(spark, talks, ranked, monkeypatch):
    monkeypatch.setattr(phrases, "CROWDED", 40)
    docs = spark.createDataFrame([(*row, 1, "x") for row in talks], "doc_id long, text string, lang string, n int, phrase string")
    got = {(r.lang, r.rank): tuple(r)[2:] for r in phrases.collocations(docs, least=8, top=25, ranked=ranked).collect()}
    want = brute_collocations(talks, 8, 25)
    assert got == want and len(want) > 40
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_pairs_are_counted_alike_in_crowded_and_sparse_tiles(monkeypatch):
    rng = np.random.default_rng(1)
    left, right = rng.integers(0, 3000, 20_000), rng.integers(0, 40, 20_000)
    want = collections.Counter(zip(left.tolist(), right.tolist()))
    for crowded in (1, 5000, 10**9):
        monkeypatch.setattr(phrases, "CROWDED", crowded)
        a, b, n = phrases.count_pairs(left, right)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want


def brute_codes(rows, parts=8, entries=16, rounds=6):
    kept = sorted((k, [math.floor(4096 * x) for x in v], label) for k, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((x - y) ** 2 for x, y in zip(part, entry)), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            owned = collections.defaultdict(list)
            for _, v, _ in kept:
                owned[near(cut(v)[p], book)[1]].append(cut(v)[p])
            books[p] = [tuple(sum(x) // len(owned[i]) for x in zip(*owned[i])) if i in owned else entry for i, entry in enumerate(book)]
    coded = [(k, label, [near(part, books[p]) for p, part in enumerate(cut(v))]) for k, v, label in kept]
    sums = collections.Counter()
    for _, label, found in coded:
        sums[label] += sum(d for d, _ in found)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((k, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found), sums[label], digest) for k, label, found in coded)


@pytest.mark.parametrize("n", [5, 400])
def test_vector_codes_equal_brute_force(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.normal(size=16).round(3).tolist(), [None, 1, 2][i % 3]) for i in range(n)]
    rows += [(900 + i, rows[3][1], 2) for i in range(n // 3)] + [(-1, None, 1), (-2, [math.nan] * 16, 1), (-3, [None] * 16, 1), (-4, [math.inf] * 16, 1), (-5, [], 1)]
    df = spark.createDataFrame([(k, v, label, 1, "x") for k, v, label in rows], "vec_id long, embedding array<double>, label int, error int, code string")
    assert sorted(map(tuple, vector_codes.compress(df.repartition(3)).collect())) == brute_codes(rows)


def test_vector_codes_of_odd_tables(spark):
    kinds = "vec_id long, embedding array<float>, label int"
    assert vector_codes.compress(spark.createDataFrame([], kinds)).count() == 0
    rows = [(None, [1.0] * 5, None), (1, [2.0] * 5, 1), (1, [2.0] * 5, 1), (2, [3.0] * 4, 1), (3, [1e30] * 5, 1)]
    got = vector_codes.compress(spark.createDataFrame(rows, kinds)).collect()
    assert len(got) == 4 and all(row.error == 0 for row in got)


BLANKS = " \t\n\v\f\r"


def brute_lines(rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    holders = collections.defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n") if doc is not None else []:
            holders[key(line)].add(doc)
    gone = {k: max(docs) for k, docs in holders.items() if len(k) >= 20 and len(docs) >= 3}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if doc is None or gone.get(key(line), doc) == doc]
        out.append((doc, len(lines), len(lines) - len(left), "\n".join(left).encode()))
    return sorted(out, key=repr)


def lined_rows():
    rng = random.Random(5)
    lines = [f"line number {i} of the common stock" for i in range(30)] + ["short", "", "é" * 19, "é" * 20, "  É" + "a" * 20 + "\t", "Shared by nearly all documents "]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(12))) + "\n" + lines[-1].upper() * (i % 4 > 0)) for i in range(80)]
    return [*rows, (80, None), (81, ""), (82, "\n" * 50_000 + lines[-1]), (7, lines[0]), (None, lines[-1] + "\n" + lines[0])]


def cleaned(index, docs):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, bytes(r.kept)) for r in repeated_lines.clean_documents(index, docs).collect()), key=repr)


def test_repeated_lines_equal_brute_force_and_come_back(spark):
    rows = lined_rows()
    frame = lambda some: spark.createDataFrame([(k, t, "k", 1) for k, t in some], "doc_id long, text string, key string, shard int")
    index = repeated_lines.add_documents(None, frame(rows))
    assert cleaned(index, frame(rows)) == brute_lines(rows)
    more = [(100 + i, f"line number {i % 50} of the common stock") for i in range(90)]
    grown = repeated_lines.add_documents(index, frame(more))
    assert cleaned(grown, frame(rows + more)) == brute_lines(rows + more)
    fewer = repeated_lines.remove_documents(grown, spark.createDataFrame([(i,) for i in [*range(40), *range(100, 190), 999]], "id long"))
    left = [(k, t) for k, t in rows if k is None or k >= 40]
    assert cleaned(fewer, frame(left)) == brute_lines(left)
    again = repeated_lines.add_documents(fewer, frame([(k, t) for k, t in rows if k is not None and k < 40]))
    assert cleaned(again, frame(rows)) == brute_lines(rows)
    assert cleaned(repeated_lines.add_documents(None, frame([])), frame(rows[:2]))[0][2] == 0


def test_filters_forget_removed_keys(monkeypatch):
    names = np.random.default_rng(3).integers(0, 2**64, 40_000, dtype=np.uint64)
    made = filter_of(names)
    others = np.random.default_rng(4).integers(0, 2**64, 40_000, dtype=np.uint64)
    assert made.holds(names).all() and made.holds(others).mean() < 0.001
    made.remove(names[:30_000])
    assert made.holds(names[30_000:]).all() and made.holds(names[:30_000]).mean() < 0.001
    small = CuckooFilter(data=made.to_bytes())
    small.remove(names[30_000:])
    assert not small.slots.any()
