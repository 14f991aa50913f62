"""Removes lines that nearly repeat an earlier line, with DataFrame functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallysheet.llm import texts as storage
from tallysheet.operators.graph import components

# Lines are compared if they share one of the runs of three words that stand for them.
# Of lines of 10 to 50 words with a fifth of them replaced, ten runs find 99.9 %.
RUNS = 10
# Runs that begin with a word of fewer bytes stand for a line only if it has too few others: unrelated lines share them.
LONG_WORD = 6
# Bits of a key that hold the place of its run.
PLACE_BITS = 24
# Has Spark remove a query's shuffle files when it ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# What parts words: all but letters and digits, with ASCII named first, which is quicker to look up.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F[^\x00-\x7F\p{L}\p{N}]]+"
# Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# Ranges that hold all of them and little else, which are much quicker to look up than scripts.
MAYBE_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u19E0-\u19FF\u2E80-\uABFF\uF900-\uFAFF\uFF66-\uFF9F\x{10000}-\x{3FFFF}]"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored and read back; the shuffle files that it took are removed, since nothing reads them again."""
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        return storage.stored(df, job)
    finally:
        conf.set(REMOVE_SHUFFLES, before)


def words_of(line: str | Column) -> Column:
    """Runs of letters and digits in lower case; in scripts without spaces, each letter is a word."""
    line = F.col(line) if isinstance(line, str) else line
    lower = F.lower(line)
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(MAYBE_UNSPACED)
    parts = F.when(unspaced, F.split(lower, f"{NOT_WORD}|(?<={UNSPACED})|(?={UNSPACED})")).otherwise(F.split(lower, NOT_WORD))
    return F.array_remove(parts, "")


def _row(id: str, text: str) -> Column:
    """What tells rows apart: their id, and their text where rows share an id."""
    return F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("text"))


def _lines(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``doc, at, value`` of all lines that aren't blank."""
    lines = docs.where(F.col(id).isNotNull()).select(_row(id, text).alias("doc"), F.posexplode(F.split(text, "\n")).alias("at", "value"))
    return lines.where(F.col("value").rlike(r"\S"))


def _places(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """``doc, at, line, words, bits0, bits1, runs`` of all lines that aren't blank.

    ``line`` is a hash of the line's words, or of its signs if it has none.
    The bits (see :func:`_bits`) and ``runs`` (see :func:`_runs`) are null for lines of fewer than ``min_words`` words.
    """
    lines = _lines(docs, id, text).select("doc", "at", "value", words_of("value").alias("own"))
    signs = F.xxhash64(F.regexp_replace("value", r"\s+", " "))
    return lines.select(
        "doc", "at", F.when(F.size("own") > 0, F.xxhash64("own")).otherwise(signs).alias("line"),
        F.size("own").alias("words"),
        *(F.when(F.size("own") >= min_words, value).alias(name) for name, value in (("bits0", _bits("own", 0)), ("bits1", _bits("own", 1)), ("runs", _runs("own")))),
    )


def _bits(words: str, half: int) -> Column:
    """64 of 128 bits, each of which is 1 if an odd number of the line's words fall on it.

    A word that is replaced changes two bits at most, and one that is added or
    left out changes one.  So lines with more differing bits than twice the edits allowed aren't similar.
    """

    def flip(bits: Column, word: Column) -> Column:
        place = F.hash(word)
        own = F.shiftright(place, 6).bitwiseAND(1)
        return bits.bitwiseXOR(F.call_function("shiftleft", (own if half else 1 - own).cast("long"), place))

    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _runs(words: str) -> Column:
    """Keys of the ``RUNS`` runs of three words that stand for a line, each with its place in the lowest bits.

    These are the runs with the least hashes, so similar lines mostly choose the same ones.
    """
    places = (1 << PLACE_BITS) - 1

    def key(word: Column, at: Column) -> Column:
        hashed = F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)).bitwiseAND((1 << 63) - 1 - places).bitwiseOR(at.cast("long"))
        return F.when(F.octet_length(word) < LONG_WORD, hashed).otherwise(hashed.bitwiseOR(F.lit(-(1 << 63))))

    runs = F.slice(F.sort_array(F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))), key)), 1, RUNS)
    # Of five words, the middle one may differ, which leaves no run of three.
    ends = F.xxhash64(*(F.get(words, F.lit(i)) for i in (0, 1, 3, 4)), F.lit("ends")).bitwiseAND(~places)
    return F.when(F.size(words) == 5, F.array_append(runs, ends)).otherwise(runs)


def _as_letters(words: str | Column) -> Column:
    """A string with one character for each word, so that ``levenshtein`` counts words that differ."""
    code = lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(20_000)) + 0x4E00)
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _keyed(places: DataFrame, lines: DataFrame) -> DataFrame:
    """``key, line, at, words, bits0, bits1``: each line under the runs that another line shares, with the run's place.

    Keys are shuffled once.  A key of very many lines spills to disk, some 30 bytes a line.
    """
    keyed = places.select("line", F.explode("runs").alias("run")).withColumn("key", F.shiftright("run", PLACE_BITS))
    same = Window.partitionBy("key")
    ends = {"least": F.min("line").over(same), "most": F.max("line").over(same)}
    shared = keyed.withColumns(ends).where("least < most").select("key", "line", F.col("run").bitwiseAND((1 << PLACE_BITS) - 1).cast("int").alias("at")).distinct()
    return shared.join(lines.select("line", "words", "bits0", "bits1"), "line")


def _maybe_similar(a: str, b: str, similarity: float) -> tuple[Column, Column]:
    """The edits allowed between two lines that share a run, and whether so few are possible."""
    of = lambda row, name: F.col(f"{row}.{name}")
    edits = F.floor(F.greatest(of(a, "words"), of(b, "words")) * F.lit(1 - similarity) + F.lit(1e-9)).cast("int")
    # Words that one line has more than the other before the shared run, and after it, are edits at least.
    before = of(a, "at") - of(b, "at")
    after = of(a, "words") - of(b, "words") - before
    apart = sum(F.bit_count(of(a, bits).bitwiseXOR(of(b, bits))) for bits in ("bits0", "bits1"))
    return edits, (F.abs(before) + F.abs(after) <= edits) & (apart <= 2 * edits)


def _with_company(keyed: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``keyed`` whose line may be similar to another one of its key."""
    _, near = _maybe_similar("x", "y", similarity)
    return keyed.alias("x").join(keyed.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.line") != F.col("y.line")) & near, "left_semi")


def _texts(docs: DataFrame, id: str, text: str, firsts: DataFrame) -> DataFrame:
    """``line, value``: the words of each line of ``firsts``, as letters, read where it first occurs."""
    wanted = firsts.select("line", F.col("first.doc").alias("doc"), F.col("first.at").alias("at"))
    found = _lines(docs, id, text).join(wanted.hint("shuffle_hash"), ["doc", "at"]).select("line", words_of("value").alias("own"))
    return found.select("line", _as_letters("own").alias("value")).dropDuplicates(["line"])


def _links(lines: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that connect whatever similar lines of one ``key`` connect, without comparing all pairs.

    Each round compares some lines of a key, one at first
    and then four times as many as the round before, with all others there, and
    is done with them.  Lines found similar take over the smallest ``tree``
    among them, under all their keys.  Lines of one tree are connected already
    and not compared again, and a key is done when it has one tree.  So a
    family of nearly equal lines costs a few comparisons a line.
    """
    edits, near = _maybe_similar("x", "head", similarity)
    # Of each pair, the line of the larger tree comes first.
    ends = F.struct("tree", "line"), F.struct("head.tree", "head.line")
    left, heads, found = lines.withColumn("tree", F.col("line")), 1, []
    while not left.isEmpty():
        head = left.groupBy("key", F.expr(f"pmod(line, {heads})").alias("part")).agg(F.min(F.struct("line", "words", "at", "bits0", "bits1", "tree")).alias("head")).drop("part")
        asked = left.alias("x").join(head, "key").where((F.col("tree") != F.col("head.tree")) & near).select(F.greatest(*ends).alias("x"), F.least(*ends).alias("y"), edits.alias("most"))
        asked = asked.select(F.col("x.line").alias("line"), F.col("y.line").alias("a"), F.col("y.tree").alias("joined"), "most").distinct()
        links = stored(
            asked.join(texts, "line").join(texts.select(F.col("line").alias("a"), F.col("value").alias("other")), "a")
            .where("levenshtein(value, other, most) >= 0").select("line", "a", "joined"),
            "line-links",
        )
        found.append(links.select("a", F.col("line").alias("b")))
        joined = links.groupBy("line").agg(F.min("joined").alias("joined"))
        left = left.join(head.select("key", "head.line"), ["key", "line"], "left_anti").join(joined, "line", "left")
        left = left.withColumn("tree", F.least("tree", "joined")).drop("joined")
        same = Window.partitionBy("key")
        several = {"least": F.min("tree").over(same), "most": F.max("tree").over(same)}
        left = stored(left.withColumns(several).where("least < most").drop(*several), "lines-left")
        heads *= 4
    return reduce(DataFrame.union, found, lines.select(F.col("line").alias("a"), F.col("line").alias("b")).limit(0))


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """``(id, row, repeats)``: the numbers, from 0, of the lines that an earlier line nearly repeats.

    Lines are compared without case and punctuation.  Two are linked if they
    are equal then, or if at least ``similarity`` of their words stay in
    place when one is edited into the other; such pairs are looked for by
    runs of words that both have, which misses few (see ``RUNS``).  Of each connected group
    the first line stays, by document id and line number.  Lines of fewer than
    ``min_words`` words repeat equal ones only.  Blank lines never count as
    repeats, nor do those of rows without an id.  ``row`` tells rows apart that
    share an id but not a text; rows equal in both count as one.
    """
    places = stored(_places(docs, id, text, min_words), "lines")
    lines = stored(
        places.groupBy("line").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("words", "bits0", "bits1"))),
        "lines-once",
    )
    keyed = stored(_with_company(stored(_keyed(places, lines), "lines-keyed"), similarity), "lines-compared")
    texts = stored(_texts(docs, id, text, lines.join(keyed.select("line").distinct(), "line")), "line-texts")
    groups = components(_links(keyed, texts, similarity))

    grouped = lines.join(groups, F.col("line") == F.col("node"), "left").where("n > 1 or component is not null")
    grouped = grouped.select("line", "first", F.coalesce("component", "line").alias("group"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    repeats = places.join(grouped.join(kept, "group").select("line", "kept"), "line").where(F.struct("doc", "at") != F.col("kept"))
    found = repeats.groupBy("doc").agg(F.collect_set("at").alias("repeats"))
    return found.select(F.col("doc.id").alias(id), F.col("doc").alias("row"), "repeats")


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8, min_words: int = 5) -> DataFrame:
    """``docs`` with all columns; repeated lines (see :func:`repeated_lines`) are cut out of the texts.

    Rows that lose every line are removed, since other rows have all they said.
    """
    found = repeated_lines(docs, id, text, similarity, min_words)
    cut = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_repeats", i))
    joined = docs.join(found.select(F.col("row").alias("_doc"), F.col("repeats").alias("_repeats")), _row(id, text) == F.col("_doc"), "left")
    left = joined.withColumn(text, F.when(F.col("_repeats").isNull(), F.col(text)).otherwise(F.array_join(cut, "\n")))
    return left.where(F.col("_repeats").isNull() | (F.trim(text) != "")).select(docs.columns)
