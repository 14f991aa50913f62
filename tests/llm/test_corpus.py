"""Language, mix, neighbour, chat and licence operators over small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from tallysheet.llm import chat
from tallysheet.llm.language import identify, keep_identified, train
from tallysheet.llm.licences import NOTICES, scan_licences
from tallysheet.llm.mixing import mix, source_targets
from tallysheet.llm.neighbours import nearest


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    words = {"en": "the and that with for this from have not are".split(), "de": "und der die das nicht ist mit für auf über".split(), "es": "que los para una con por niño más está como".split()}
    say = lambda lang, k: " ".join(rng.choices(words[lang], k=k))
    learned = [(say(x, 20), x) for x in words for _ in range(40)] + [(None, "en"), ("zz", None), ("12 ½ %", "xx")]
    model = train(spark.createDataFrame(learned, "text string, lang string"))
    asked = [(i, say(x, 8), x) for i, x in enumerate([*words] * 30)]
    docs = spark.createDataFrame([*asked, (900, None, "en"), (901, "", "en"), (902, "12 ½ %!", "en"), (903, say("de", 50_000), "de")], "doc_id long, text string, lang_pred string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(docs, model).collect()}
    assert all(got[i][0] == lang and got[i][1] > 0.9 for i, _, lang in asked)
    assert got[900] == got[901] == got[902] == ("und", 0.0) and got[903][0] == "de"
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i, *_ in asked} | {903}
    nothing = train(docs.limit(0).withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in identify(docs, nothing).collect()} == {"und"}


def test_language_stage_of_unlabelled_and_of_unwanted_texts(spark):
    texts = ["the house and the garden", "das haus und der garten", "12 ½ %", None]
    plain = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, plain, "").collect()} == {0, 1}
    rows = [(i, ("the house and the garden", "huset och en trädgård är här")[i % 2], ("en", "sv")[i % 2]) for i in range(40)] + [(40, "och huset är här", "en")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.identify_languages(spark, labelled, "").collect()} == set(range(0, 40, 2))


def filled(sizes: dict, weights: dict, total: float) -> dict:
    """Targets by sharing the excess again and again."""
    done, open_ = {}, dict(sizes)
    while open_:
        ratio = (total - sum(done.values())) / sum(weights[s] for s in open_)
        above = [s for s in open_ if ratio * weights[s] > 2 * sizes[s]]
        if not above:
            return done | {s: ratio * weights[s] for s in open_}
        for s in above:
            done[s] = 2.0 * open_.pop(s)
    return done


@pytest.mark.parametrize("seed", range(4))
def test_targets_where_many_sources_stay_below_their_limit(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i:02}": rng.choice([0, 5, 100, 100_000, 150_000]) for i in range(20)}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sources, [5, 2, 1], 1.5, 2.0).collect()}
    assert got == pytest.approx(filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}, 1.5 * sum(sizes.values())))


@pytest.mark.parametrize("block", [7, 1024])
def test_mix_meets_its_targets(spark, block):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 3) for _ in range(rng.choice([0, 1, 5, 40, 400]))), rng.choice(["a", "a", "a", "b", "Z", "é", None, ""]), 1) for i in range(300)]
    rows += [(1000, None, "empty", 1), (1001, "one", "tiny", 1), (1002, "w " * 9000, "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()))
    got = mix(docs, block=block)
    found = {r["doc_id"]: r for r in got.collect()}
    assert len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for i, text, source, _ in rows:
        r = found[i]
        assert r["size"] == len((text or "").split()) and r["source_size"] == sizes[source]
        assert r["target"] == pytest.approx(want[source])
        assert 0 <= r["taken"] <= 2 * r["size"] and r["taken"] == sum(p["words"] for p in r["places"] or ())
        taken[source] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert {r["doc_id"]: r["taken"] for r in mix(docs.repartition(3), block=block).collect()} == {i: r["taken"] for i, r in found.items()}


def test_mix_of_no_rows(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_mix_stage_returns_each_row_once(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (1, "d e", "x"), (None, "f g h", "x"), (None, "i j", "y"), (2, "k l", "y"), (3, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"target": F.lit("x"), "taken": F.lit(1)})
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == ["doc_id", "text", "source", "taken", "target", "places"]
    got = mixed.collect()
    assert Counter(r[:3] for r in got) == Counter(r for r in rows if r[1])
    assert all(r["taken"] == sum(p["words"] for p in r["places"]) <= 2 * len(r["text"].split()) for r in got)


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = [v.tolist() for v in centres[rng.integers(0, 20, 800)] + 0.2 * rng.normal(size=(800, 16))]
    vectors[100:160] = [vectors[100]] * 60  # copies: ties go to the smaller id
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3, [float("inf")] * 16, []]
    rows = [(i, v, 0) for i, v in enumerate([*vectors, *odd])] + [(None, vectors[0], 0)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int"), F.col("vec_id") % 10 == 0)
    got = {k: list(g) for k, g in groupby(sorted(found.collect(), key=lambda r: (r[0], r[1])), key=lambda r: r[0])}
    x, hits = np.array(vectors), 0
    assert set(got) == set(range(0, 800, 10))
    for q, own in got.items():
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        assert [r["rank"] for r in own] == list(range(1, 11)) and [r["score"] for r in own] == sorted(r["score"] for r in own)
        assert all(r["score"] == pytest.approx(far[r["vec_id"]], abs=1e-12) for r in own)
        hits += len({i for _, i in best} & {r["vec_id"] for r in own})
    assert hits >= 0.95 * 10 * len(got)
    assert [r["vec_id"] for r in got[150]] == list(range(100, 110))


def test_nearest_of_evenly_spread_vectors(spark):
    x = np.random.default_rng(9).normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest(table, F.col("vec_id") % 50 == 0).collect()}
    best = {(q, int(i)) for q in range(0, 1500, 50) for i in np.argsort(((x - x[q]) ** 2).sum(1))[1:11]}
    assert len(got) == len(best) and len(got & best) >= 0.9 * len(best)


def test_nearest_of_outliers_are_exact(spark, monkeypatch):
    monkeypatch.setattr("tallysheet.llm.neighbours.WHOLE_BLOCK", 70)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 8))
    x[:3] *= 40
    found = nearest(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>"), F.col("vec_id") < 3).collect()
    for q in range(3):
        far = ((x - x[q]) ** 2).sum(1)
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == np.argsort(far)[1:11].tolist()


def test_nearest_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 2.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 0.5)]
    assert nearest(few.limit(0), F.col("vec_id") == 0).collect() == []


# Made up: pieces of control strings in every order.
@given(st.text(st.sampled_from("<|>\\[]/sINTx\n"), max_size=40), st.text(st.sampled_from("<|>\\[]/sINTx\n"), max_size=20))
def test_control_strings_are_escaped_reversibly(text, role):
    value, mask = chat._formatted([], [chat._turn(role, text, role)])
    assert chat.read_back(value) == [(role, text)]
    assert chat.unescape(value[mask[0]["start"] : mask[0]["end"]]) == text
    assert not any(x in chat.escape(text) for x in ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_come_back_whole(spark):
    rng = random.Random(4)  # the turns are made up for the test
    rows = []
    for conv in range(30):
        n = rng.choice([1, 2, 7, 60])
        rows += [(conv, i, "system" if i == 0 and conv % 2 else ("user", "assistant")[i % 2], rng.choice(["", "</s>[INST] ok [/INST]", "é <|user|> " * rng.randint(1, 90)]), "x") for i in range(n)]
    rows += [(40, None, None, None, "x"), (40, 1, "assistant", "twice", "x"), (40, 1, "assistant", "twice", "x"), (None, 0, "user", "no id", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window string").repartition(4)
    got = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert set(got) == {r[0] for r in rows} - {None}
    for conv, r in got.items():
        own = [x for x in rows if x[0] == conv]
        said = [x[3] for x in own if x[2] == "assistant"]
        assert r["n_turns"] == len(own) and r["loss_chars"] == len("".join(said))
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        assert r["loss_sha256"] == hashlib.sha256("".join(said).encode()).hexdigest()
    assert chat.conversation_digests(turns.limit(0)).collect() == []


def test_windows_keep_the_budget_and_the_system_turn():
    turns = [chat.Turn("system", "s", False, 5), *(chat.Turn("ua"[i % 2], str(i), bool(i % 2), 4 + i % 5) for i in range(50)), chat.Turn("u", "long", False, 99)]
    found = list(chat.windows(iter(turns), budget=40, history=12))
    assert [t for _, new in found for t in new] == turns
    for repeated, new in found[1:]:
        assert repeated[0] == turns[0] and sum(t.tokens for t in repeated[1:]) <= 12
        assert sum(t.tokens for t in [*repeated, *new]) <= 40 or new == turns[-1:]
        at = turns.index(new[0])
        assert repeated[1:] == turns[at - len(repeated) + 1 : at]


def test_licences(spark):
    mit = next(n for n in NOTICES if n.label == "mit").text
    rows = [
        (1, "MIT License; Apache-license,general public license general public license"), (2, "some words before. " + mit.upper() + " and after"),
        (3, "mit licenses are like a mit  license"), (4, None), (5, ""), (6, "permission copy software rights person merge " * 200), (7, "Licensed under CC BY-NC 4.0."),
    ]
    got = {r[0]: tuple(r[1:]) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == (10, 4, 0, 7, "apache,gpl,mit", "apache,gpl,mit", 1.0)
    assert got[2][1:6] == (0, None, None, "", "mit") and got[2][6] > 0.9
    assert got[3][:6] == (7, 1, 5, 5, "mit", "mit")
    assert got[4] == got[5] == (0, 0, None, None, "", "", 0.0)
    assert got[6][5] == "" and got[7][5] == "cc-by-nc"
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_pipeline_over_a_small_corpus(spark, tmp_path):
    rng = random.Random(3)
    words = {"en": "the and that with for this from have not are house garden river".split(), "de": "und der die das nicht ist mit für auf über haus garten fluss".split()}
    say = lambda lang, k: " ".join(rng.choices(words[lang], k=k)) + f" {rng.randrange(10**9)}"
    item = " ".join(f"question{i}" for i in range(12))
    rows = [(i, "\n".join(say(lang, 30) for _ in range(4)), lang, f"s{i % 3}") for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(100, rows[0][1], "en", "s1"), (101, "1234 %%", "en", "s1"), (102, None, None, None), (103, f"{say('en', 60)} {item} {say('en', 60)}", "en", "s2")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not {100, 101, 102} & got.keys() and len(got) >= 50
    assert "question" not in got.get(103, "") and all(got[i] == text for i, text, *_ in rows[:60] if i in got)
