"""Passage, fingerprint, line and benchmark operators against brute force over small made-up texts."""

from __future__ import annotations

import random
import re
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
import xxhash

from tallysheet.llm import repeats
from tallysheet.llm.decontaminate import contamination, remove_contamination
from tallysheet.llm.lines import _keyed, _places, _with_company, repeated_lines, stored, without_repeated_lines
from tallysheet.llm.simhash import fingerprint, keep_one, near_duplicates
from tallysheet.llm.substrings import remove_repeated_words
from tallysheet.llm.suffixes import remove_repeated_bytes

DOCS = "doc_id long, text string, doc string, spans string, size int"


def made_up_texts(seed: int, n: int = 60, letters: str = "abcdefghé") -> list[str | None]:
    """Texts that share passages of many lengths, besides copies, periodic, empty and null ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(letters, k=rng.randint(1, 4)))
    text = lambda k: " ".join(word() for _ in range(k))
    shared = [text(rng.randint(5, 40)) for _ in range(8)]
    out: list[str | None] = [None, "", " \n\t ", "ab " * 90, "ab " * 70, "x" * 300, "x" * 210]
    for _ in range(n):
        parts = [text(rng.randint(0, 12)) if rng.random() < 0.5 else rng.choice(shared) for _ in range(rng.randint(1, 6))]
        out.append("  ".join(parts) if rng.random() < 0.3 else " ".join(parts))
    return out + out[10:20]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in enumerate(texts)], DOCS).repartition(5)


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_repeated_words(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    texts, n = made_up_texts(1), 8
    first = {}
    cut = [(t or "").split() for t in texts]
    for i, words in enumerate(cut):
        for at in range(len(words) - n + 1):
            first.setdefault(tuple(words[at : at + n]), i)
    want = {}
    for i, words in enumerate(cut):
        gone = {at + k for at in range(len(words) - n + 1) if first[tuple(words[at : at + n])] < i for k in range(n)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_words(frame(spark, texts), words=n).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 100


@pytest.mark.parametrize("block", [1 << 16, 64])
def test_passage_repeated_with_its_surroundings(spark, monkeypatch, block):
    monkeypatch.setattr(repeats, "BLOCK", block)
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    quoting = f"{say('before', 40)} {say('quoted', 60)} {say('after', 40)}"
    texts = [f"{say('x', 30)} {say('quoted', 60)} {say('y', 30)}", f"{quoting} {say('between', 35)} {quoting} {quoting}"]
    got = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in remove_repeated_words(frame(spark, texts)).collect()}
    assert got == {0: (0, texts[0]), 1: (180, " ".join(w for w in texts[1].split() if not w.startswith("quoted")))}


@pytest.mark.parametrize(("block", "group"), [(1 << 16, 1 << 14), (64, 2)])
def test_repeated_bytes(spark, monkeypatch, block, group):
    monkeypatch.setattr(repeats, "BLOCK", block)
    monkeypatch.setattr(repeats, "GROUP", group)
    texts, n = made_up_texts(2), 40
    data = [(t or "").encode() for t in texts]
    count = defaultdict(int)
    for b in data:
        for at in range(len(b) - n + 1):
            count[b[at : at + n]] += 1
    want = {}
    for i, b in enumerate(data):
        gone = {at + k for at in range(len(b) - n + 1) if count[b[at : at + n]] > 1 for k in range(n)}
        want[i] = (len(b), len(gone), sum(k - 1 not in gone for k in gone), bytes(x for k, x in enumerate(b) if k not in gone))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_bytes(frame(spark, texts), length=n).collect()}
    assert got == want
    assert sum(x[1] for x in want.values()) > 100


def test_passages_of_rows_without_an_id_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (2, "a b c d e")], "doc_id long, text string")
    assert {(r[0], r[2]) for r in remove_repeated_words(rows, words=2).collect()} == {(None, 0), (1, 0), (2, 4)}
    assert remove_repeated_words(rows.limit(0)).collect() == []
    assert remove_repeated_bytes(rows.limit(0)).collect() == []


def test_near_duplicates_link_every_pair_within_three_bits(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(4)]
    texts = [None, "", "A b", "a  B", *base]
    for _ in range(120):
        words = rng.choice(base).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "zz"
        texts.append(" ".join(words))
    marks = []
    for t in texts:
        words = (t or "").lower().split()
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [fingerprint(None if t is None else t.encode(), 3) % (1 << 64) for t in texts] == marks
    group = list(range(len(texts)))
    for _ in range(12):
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    docs = frame(spark, texts)
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (m, g) for i, (m, g) in enumerate(zip(marks, group, strict=True))}
    kept = keep_one(docs)
    assert {r["doc_id"] for r in kept.collect()} == set(group) and kept.columns == docs.columns
    assert keep_one(docs.limit(0)).count() == 0


def contaminated(text, items, n):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        k = min(n, len(item))
        for at in range(len(item) - k + 1) if k else ():
            for i in range(len(own) - k + 1):
                if own[i : i + k] == item[at : at + k]:
                    hit |= set(range(i, i + k))
                    found.add(name)
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("part", [500_000, 20])
def test_contamination(spark, monkeypatch, part):
    monkeypatch.setattr("tallysheet.llm.decontaminate.AUTOMATON_WORDS", part)
    rng = random.Random(5)
    say = lambda k: "".join(rng.choice("aAbc") + rng.choice([" ", ", ", "-"]) for _ in range(k))
    items = [(str(i), say(rng.choice([0, 2, 3, 5, 6, 12, 20]))) for i in range(12)] + [("12", "b c a a"), ("13", None), ("14", "é-B c9")]
    texts = [None, "", "é b C9 x"] + [say(rng.randint(0, 40)) for _ in range(60)] + [items[0][1] * 2]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: (r["n_words"], sum(x["end"] - x["first"] for x in r["spans"]), sorted(r["items"])) for r in contamination(frame(spark, texts), bench, window=6).collect()}
    assert got == {i: contaminated(t, [x for x in items if x[1]], 6) for i, t in enumerate(texts)}


def test_contaminated_passages_are_cut_and_mostly_copied_documents_removed(spark):
    leak = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Start, {leak.upper()}! " + "end " * 12), (2, leak), (3, "Nothing here."), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert {r[0]: r[1] for r in remove_contamination(docs, bench).collect()} == {1: "Start, ! " + "end " * 12, 3: "Nothing here.", 4: None}
    assert remove_contamination(docs, bench.limit(0)).count() == 4


def test_items_in_parts_are_judged_together(spark, monkeypatch):
    monkeypatch.setattr("tallysheet.llm.decontaminate.AUTOMATON_WORDS", 12)
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared = say("s", 4)
    items = [(1, f"{say('a', 8)} {shared}"), (2, f"{shared} {say('b', 8)}"), (3, say("c", 12))]
    overlapping = f"{say('a', 8)} {shared} {say('b', 8)}"
    rows = [(1, f"{overlapping} {say('rest', 30)}"), (1, f"{say('c', 12)} {say('a', 8)} {shared} {say('rest', 16)}"), (None, say("rest", 5)), (None, say("c", 12)), (2, None)]
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(str, (tuple(r) for r in remove_contamination(docs, bench).collect()))) == sorted(map(str, [(1, f" {say('rest', 30)}"), rows[2], rows[4]]))
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["spans"]], sorted(r["items"])) for r in contamination(docs, bench).collect()]
    assert sorted(map(str, found)) == sorted(map(str, [(1, 50, [(0, 20)], ["1", "2"]), (1, 40, [(0, 24)], ["1", "3"]), (None, 5, [], []), (None, 12, [(0, 12)], ["3"]), (2, 0, [], [])]))


def test_repeated_lines(spark):
    long = " ".join(f"word{i}" for i in range(300))
    near = long.replace("word150", "other")
    apart = " ".join(f"word{i}" for i in reversed(range(300)))
    rows = [
        (1, f"One two three four five.\nshort line\n{long}"), (2, f"ONE two - three four, five\nshort line\n{near}\nof its own it is this one"),
        (3, "one two three four five"), (4, None), (5, ""), (6, apart), (None, "one two three four five"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as line", "1 as at", "2 as kept")
    assert {r[0]: sorted(r[2]) for r in repeated_lines(docs).collect()} == {2: [0, 1, 2], 3: [0]}
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns
    assert {r[0]: r[1] for r in left.collect()} == {1: rows[0][1], 2: "of its own it is this one", 4: None, 5: "", 6: apart, None: rows[6][1]}
    assert without_repeated_lines(docs.limit(0)).count() == 0


def word_edits(x: list[str], y: list[str]) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    rows = [(1, "the first line of them all"), (2, "the first line of them all\nand one that follows it here"), (2, "only this row says these words\nthe first line of them all"), (None, "the first line of them all")]
    left = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in left) == sorted(["the first line of them all"] * 2 + ["and one that follows it here", "only this row says these words"])


def test_families_of_near_lines(spark):
    """Large families, whose members are often linked through others only, against a comparison of all pairs."""
    rng = random.Random(5)
    texts = []
    for family in range(3):
        base = [f"w{family}x{i}" for i in range((40, 90, 200)[family])]
        for _ in range(40):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(50)}"
            texts.append(words)
    rng.shuffle(texts)

    group = list(range(len(texts)))
    for i, x in enumerate(texts):
        for j in range(i):
            if group[i] != group[j] and word_edits(x, texts[j]) <= 0.2 * max(len(x), len(texts[j])):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    want = {i for i, g in enumerate(group) if g != i}
    assert len(want) == len(texts) - 3
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r[0] for r in repeated_lines(docs).collect()} == want


def test_lines_with_a_fifth_of_their_words_changed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(10**6)}" for _ in range((10, 25, 50)[i % 3])]
        near = list(words)
        for at in rng.sample(range(len(words)), (1, len(words) // 5)[i % 2]):
            near[at] = "changed"
        rows += [(i, " ".join(words)), (1000 + i, " ".join(near))]
    long = [f"long{i}" for i in range(5000)]
    rows += [(500, " ".join(long)), (1500, " ".join(long[:50] + [f"new{i}" for i in range(400)] + long[50:]))]
    found = {r[0] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= {i for i, _ in rows if i >= 1000} and len(found) >= 0.97 * 151 and 1500 in found


def test_short_and_unspaced_lines(spark):
    rows = [(1, "Menu\n***\n\n今日は天気がとても良いです"), (2, "menu\n***\n\n今日は天気がとても良いでし\nMenus"), (3, "* * *\n今日は")]
    assert {r[0]: sorted(r[2]) for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {2: [0, 1, 3]}


def test_storing_lines_leaves_no_shuffle_files(spark):
    root = Path(spark.sparkContext.getConf().get("spark.local.dir", tempfile.gettempdir()))
    files = lambda: set(root.glob("blockmgr-*/*/shuffle_*.data"))
    before, rows = files(), spark.range(1000).repartition(3, "id")
    rows.collect()
    others = files()
    assert others - before
    stored(rows, "lines")
    assert not files() - others


def test_five_words_with_one_changed(spark):
    rows = [(10 * i + at, " ".join(f"w{i}x{j}" if j != at - 1 else f"new{i}" for j in range(5))) for i in range(10) for at in (0, 3)]
    assert {r[0] for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {10 * i + 3 for i in range(10)}


def test_unrelated_lines_that_share_a_run_are_not_compared(spark):
    rng = random.Random(13)
    say = lambda k: " ".join(f"w{rng.randrange(10**4)}" for _ in range(k))
    rows = [(i, f"{say(15)} according to everybody {say(15)}") for i in range(300)]
    rows += [(1000, rows[0][1].replace("everybody", "nobody")), (1001, rows[1][1] + " indeed")]
    places = _places(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 5)
    keyed = _keyed(places, places.select("line", "words", "bits0", "bits1").distinct())
    assert keyed.select("line").distinct().count() > 50
    assert _with_company(keyed, 0.8).select("line").distinct().count() == 4
