"""Shingle-set near-duplicates, collocations and whitening against brute-force versions over small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallysheet.llm import minhash, phrases
from tallysheet.llm.minhash import near_duplicates
from tallysheet.llm.phrases import collocations
from tallysheet.llm.whitening import principal_components, whitened


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows, size):
    """Smallest id reachable, by comparing all pairs."""
    sets = [shingle_set(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if sets[i] and sets[j] and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    least = {}
    for i, (id, _) in enumerate(rows):
        least[find(i)] = min(id, least.get(find(i), id))
    return [(id, len(s), least[find(i)]) for i, ((id, _), s) in enumerate(zip(rows, sets, strict=True))]


def edited(rng, words, share):
    return [rng.choice("abcdefghij") * 9 if rng.random() < share else w for w in words]


@pytest.mark.parametrize(("size", "block"), [(2, 512), (2, 16), (5, 512)])
def test_similar_texts_are_grouped_as_by_comparing_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(25):  # families of near copies: chains, pairs just under and over the limit
        text = rng.choices(vocabulary, k=rng.choice([3, 6, 11, 40, 300]))
        for _ in range(rng.choice([1, 2, 9])):
            rows.append(" ".join(text))
            text = edited(rng, text, rng.choice([0.01, 0.04, 0.1]))
    crowd = rng.choices(vocabulary, k=60)
    rows += [" ".join(edited(rng, crowd, 0.05)) for _ in range(90)]
    rows += ["One", "one", "one two", "ONE\ttwo", "one one", "", " \n", None, "a b a b a b", "a b a", "É b", "é b", " ".join(rng.choices(vocabulary, k=30_000))]
    rng.shuffle(rows)
    rows = list(enumerate(rows, 5))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, node int, component_id string").repartition(3)
    got = near_duplicates(docs, shingle=size)
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    found = sorted(tuple(r) for r in got.collect())
    assert found == [(i, n, c, i == c) for i, n, c in sorted(expected_groups(rows, size))]


def test_similar_texts_without_or_with_shared_ids(spark):
    rows = [(None, "a b c"), (None, "a b c"), (3, "a b c"), (4, "a b c"), (4, "a b c"), (4, "d e f"), (1, "d e f"), (2, None), (2, "")]
    got = Counter(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=2).collect())
    assert got == Counter({(None, 2, None, True): 2, (3, 2, 3, True): 1, (4, 2, 3, False): 2, (4, 2, 1, False): 1, (1, 2, 1, True): 1, (2, 0, 2, True): 2})
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_estimates_come_near_the_similarity():
    rng = np.random.default_rng(1)
    for n in (5, 60, 4000):
        both = rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64) * np.uint64(2)
        a, b = np.unique(both[: n + n // 2]), np.unique(both[n // 2 :])
        likely = minhash.estimate(minhash.registers(a), minhash.registers(b)[None], len(a), np.array([len(b)]))[0]
        assert likely == pytest.approx(len(np.intersect1d(a, b)) / len(np.union1d(a, b)), abs=0.12)


def expected_phrases(rows, support, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    found = {}
    frequent = {p: a for p, a in counts.items() if a >= support and len(p[1]) > 1}
    for (lang, p), a in frequent.items():
        around = [b for (other, q), b in frequent.items() if other == lang and len(q) > len(p) and p in (q[i : i + len(p)] for i in range(len(q)))]
        if not any(100 * b >= 50 * a for b in around):
            cuts = [(1000000 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    ]


@pytest.mark.parametrize("support", [10, 3])
def test_collocations_against_a_plain_count(spark, support):
    rng = random.Random(7)
    common = ["new york", "new york city", "über alles", "a\ta a a", "é\x00 \x1c", "Of The", "x. y", "the", "of", "end\r\nnow", "q!"]
    rows = [(" ".join(rng.choices(common, k=rng.choice([0, 1, 3, 12]))), rng.choice(["en", "de", None, "und"])) for _ in range(400)]
    rows += [(None, "en"), ("", None), ("only only " * 20_000, "xx")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, score int").repartition(5)
    got = sorted(tuple(r) for r in collocations(docs, support=support, top=12).collect())
    assert got == sorted(expected_phrases(rows, support, 12))
    assert collocations(docs.limit(0)).collect() == []


def test_chunks_hold_every_piece(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK", 5)
    texts = ["a b. c", "d " * 20, None, "", "e f g h"]
    batches = [pa.record_batch([pa.array(texts), pa.array(["x", "y", "x", "x", "x"]), pa.array([0, 0, 1, 1, 0])], ["text", "lang", "shard"])] * 2
    held = Counter((lang, b" ".join(piece).decode()) for lang, _, words in phrases._chunks(iter(batches)) for piece in words)
    assert held == Counter({("x", "a b"): 2, ("x", "c"): 2, ("y", " ".join("d" * 20)): 2, ("x", "e f g h"): 2})


def test_scores_of_counts_whose_products_pass_64_bits(spark, monkeypatch):
    f = {"": 10**15, "a": 10**14 + 7, "b": 10**14 + 3, "a b": 10**14 - 9}
    counted = spark.createDataFrame([("en", p, len(p.split()), n) for p, n in f.items()], "lang string, phrase string, size int, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: counted)
    (row,) = collocations(spark.createDataFrame([("a b", "en")], "text string, lang string")).collect()
    assert row["score"] == 1000000 * f["a b"] ** 2 // (f["a"] * f["b"])


@pytest.mark.parametrize(("n", "rank"), [(1, 1), (7, 7), (40, 11), (65, 65)])
def test_components_of_a_matrix(n, rank):
    rng = np.random.default_rng(n)
    factor = rng.normal(size=(n, rank)) * np.logspace(0, -3, rank)
    matrix = factor @ factor.T
    values, components = principal_components(matrix)
    assert len(values) == rank and values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:rank], rel=1e-9)
    assert components @ components.T == pytest.approx(np.eye(rank), abs=1e-9)
    assert components.T * values @ components == pytest.approx(matrix, abs=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    vectors[10:20] = vectors[10]
    odd = [None, [], [1.0], [math.nan] * 6, [None] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, 0) for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[0].tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int").repartition(4)
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes.T[::-1]
    got = whitened(table, count=4).collect()
    assert len(got) == 4 * n
    cells = np.array([[r["whitened"] for r in sorted((r for r in got if r["vec_id"] == i), key=lambda r: r["component"])] for i in range(500)])
    want = (x[:500] - sums / n) @ axes[:4].T / np.sqrt(values[:4])
    assert cells * np.sign(cells[0]) == pytest.approx(want * np.sign(want[0]), abs=1e-9)
    for r in got:
        i = r["vec_id"] or 0
        assert r["n"] == n and r["deviation"] == sum(int(n * a - s) ** 2 for a, s in zip(x[i], sums, strict=True))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9) and r["identity_error"] < 1e-9


def test_whitening_without_variance_has_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitened(same).collect() == whitened(same.limit(0)).collect() == []
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(round(abs(r["whitened"]), 9) for r in whitened(line).collect()) == [1.0, 1.0]
