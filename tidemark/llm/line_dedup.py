"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

Each line is the set of its words. Words are ordered by rarity, and two lines
that are similar enough share a word among the first few, rarest ones of each.
Lines meet under these words. Pairs whose lengths differ too much, whose shared
word comes too late in either line, or whose word sketches differ too much can't
be similar and go no further. The others are compared exactly, and the later
line of a match is removed.

Equal sets are joined by hash first. Lines that share a word with few others are
paired with each of them. Under a word that many lines share, every line is paired
with the earliest line of its length. Each line is first compared with the one
partner that shares most of its rare words; only lines that this leaves standing
are compared with all others, so a large family of near copies doesn't become all
its pairs. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import stored, temporary

#: So many of the most frequent words are ordered by their counts; all others come before them.
RANKED_WORDS = 1 << 16
RANK_SLOTS = 1 << 18
#: Up to so many lines that share a word are compared pair by pair.
FEW_LINES = 64
FILTER_BITS = 1 << 22
SKETCH_LONGS = 4


def _fixed_array(values: Iterable[int]) -> Column:
    """A literal array; the optimiser evaluates the cast once."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _split_lines(docs: DataFrame) -> DataFrame:
    """One row a line. Other white space becomes a space, so that lines split at a plain character."""
    others = "\t\v\f\r"
    odd = F.lit(False)
    for space in others:
        odd |= F.col("text").contains(space)
    plain = F.when(odd, F.translate("text", others, " " * len(others))).otherwise(F.col("text"))
    return docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split(plain, "\n")).alias("line_no", "line"))


def _lines(docs: DataFrame) -> DataFrame:
    """One row a line, with the hashes of its distinct words."""
    hashes = F.transform(F.split("line", " "), lambda w: F.xxhash64(w))
    words = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    return _split_lines(docs).select("doc_id", "line_no", F.length(F.trim("line")).alias("chars"), words.alias("words"))


def _rarity(docs: DataFrame) -> Column:
    """The frequent words' ranks, the most frequent word last, in the upper 17 bits of a long.

    A word finds its rank by the last bits of its hash. Words that aren't ranked
    get 0, or the rank of a frequent word with the same bits; any order will do
    that is the same for all lines.
    """
    words = _split_lines(docs).select(F.explode(F.split("line", " ")).alias("word"))
    frequent = words.groupBy(F.xxhash64("word").alias("word")).count().orderBy(F.desc("count"), "word").limit(RANKED_WORDS)
    ranks = {row.word & (RANK_SLOTS - 1): rank + 1 for rank, row in enumerate(reversed(frequent.collect()))}
    return _fixed_array(ranks.get(slot, 0) << 46 for slot in range(RANK_SLOTS))


def _overlap_needed(a: Column, b: Column, percent: int) -> Column:
    return F.ceil(percent * (a + b) / (100 + percent))


def _may_match(x: str, y: str, percent: int) -> Column:
    """Length, positional and sketch filters for lines that share the word at their places."""
    nx, ny, px, py = (F.col(f"{t}.{c}") for c in ("n", "place") for t in (x, y))
    needed = _overlap_needed(nx, ny, percent)
    differing = F.bit_count(F.col(f"{x}.sketch").bitwiseXOR(F.col(f"{y}.sketch")))
    return (1 + F.least(nx - px - 1, ny - py - 1) >= needed) & (differing <= nx + ny - 2 * needed)


def _matched(ends: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The later lines of the distinct pairs (earlier, later) that are similar enough."""
    wanted = ends.select(F.explode(F.array("earlier", "later")).alias("line")).distinct()
    bit = F.pmod(F.xxhash64("line"), F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(xxhash64(line), {FILTER_BITS}) & 63 as int)))").alias("bits"))
    cells = {row["cell"]: row["bits"] for row in bits.collect()}
    # A fixed-size Bloom filter keeps most other lines out of the join's shuffle.
    members = _fixed_array(cells.get(i, 0) for i in range(FILTER_BITS // 64))
    lines = _lines(docs).select(F.struct("doc_id", "line_no").alias("line"), "words")
    sets = lines.withColumn("b", bit).filter(
        F.getbit(F.element_at(members, (F.shiftright("b", 6) + 1).cast("int")), (F.col("b") % 64).cast("int")) == 1
    )
    sets = sets.join(wanted, "line", "left_semi").select("line", "words").dropDuplicates(["line"])
    sets = sets.select("line", "words", F.size("words").alias("n"), _wide_sketch().alias("sketch"))
    with temporary(sets, "sets") as sets:
        # Most pairs end here, before any word set travels.
        x, y = (sets.select(F.col("line").alias(end), F.struct("n", "sketch").alias(t)) for end, t in (("earlier", "x"), ("later", "y")))
        needed = _overlap_needed(F.col("x.n"), F.col("y.n"), percent)
        differing = sum(F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_LONGS))
        near = ends.join(x, "earlier").join(y, "later").filter(differing <= F.col("x.n") + F.col("y.n") - 2 * needed)
        near = near.select("earlier", "later", needed.alias("needed"))
        words = sets.select("line", "words")
        both = near.join(words.toDF("later", "y"), "later").join(words.toDF("earlier", "x"), "earlier")
        similar = both.filter(F.size(F.array_intersect("x", "y")) >= F.col("needed"))
        return stored(similar.select(F.col("later").alias("line")).distinct(), "matched")


def _wide_sketch() -> Column:
    """Longs with one bit flipped for each word; two sets differ in at least as many words as their sketches in bits."""
    return F.array(*[
        F.expr(
            f"aggregate(filter(words, word -> (shiftright(word, 6) & {SKETCH_LONGS - 1}) = {i}), 0L, "
            "(bits, word) -> bits ^ shiftleft(1L, cast(shiftright(word, 8) & 63 as int)))"
        )
        for i in range(SKETCH_LONGS)
    ])


def _distinct_pairs(met: DataFrame) -> DataFrame:
    """Each pair once, with the number of words under which its lines met."""
    return met.filter("earlier is not null").groupBy("earlier", "later").count()


def drop_repeated_lines(docs: DataFrame, percent: int = 80, min_chars: int = 10) -> DataFrame:
    """Remove from every text the lines that match an earlier line of the table.

    Lines come in the order of doc_id and their place in the text. A line is
    removed if the words it shares with some earlier line are at least
    ``percent`` % of the words in either; repeated words count once. Lines of
    fewer than ``min_chars`` characters, such as one-word headings, stay.

    Returns ``docs`` (doc_id, text and any others) with the remaining lines in
    text, and ``removed_lines``, the number of lines removed; a column of that
    name is replaced. Null texts, and rows without an id, come back as they
    are. Rows with the same id count as one document. Every row stays, with an
    empty text if all its lines go. An empty table gives an empty table.
    """
    rarity = _rarity(docs)
    ordered = F.transform("words", lambda w: rarity[w.bitwiseAND(F.lit(RANK_SLOTS - 1)).cast("int")].bitwiseOR(F.shiftrightunsigned(w, 18)))
    sketch = F.expr("aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, cast(word & 63 as int)))")
    lines = _lines(docs).select("doc_id", "line_no", "chars", F.size("words").alias("n"), sketch.alias("sketch"), F.sort_array(ordered).alias("words"))
    prefix = F.slice("words", 1, F.col("n") - F.ceil(percent * F.col("n") / 100).cast("int") + 1)
    lines = stored(lines.select("doc_id", "line_no", "chars", "n", "sketch", F.xxhash64("words").alias("set_id"), prefix.alias("prefix")), "lines")
    # Filtered only here, as a filter below would work out every line's words once more.
    lines = lines.filter((F.col("n") > 0) & (F.col("chars") >= min_chars))

    first = F.min(F.struct("doc_id", "line_no", "n", "sketch", "prefix")).alias("first")
    sets = lines.groupBy("set_id").agg(first).select("first.*")
    # One shuffle serves the counts, the centres and both sides of the join; without the filter, the join's would be another one.
    rows = sets.select("doc_id", "line_no", "n", "sketch", F.posexplode("prefix").alias("place", "word"))
    rows = rows.filter("word is not null and n is not null and sketch is not null").repartition("word")
    sized = rows.withColumn("size", F.count("*").over(Window.partitionBy("word"))).withColumn("line", F.struct("doc_id", "line_no"))
    sharing = (F.col("x.word") == F.col("y.word")) & (F.col("x.line") < F.col("y.line")) & _may_match("x", "y", percent)

    few = sized.filter(F.col("size").between(2, FEW_LINES))
    pairs = few.alias("x").join(few.alias("y"), sharing).select(F.col("x.line").alias("earlier"), F.col("y.line").alias("later"))

    many = sized.filter(F.col("size") > FEW_LINES)
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)))
    member = F.struct("line", "n", "place", "sketch", "word")
    centred = many.select(member.alias("y"), F.min(member).over(Window.partitionBy("word", band)).alias("x"))
    centred = centred.select(F.when(sharing, F.col("x.line")).alias("earlier"), F.col("y.line").alias("later"), "y.n", "y.place", "y.sketch", "y.word")

    met = pairs.unionByName(centred, allowMissingColumns=True)
    with temporary(met, "pairs") as met, temporary(_distinct_pairs(met), "ends") as ends:
        closest = ends.groupBy("later").agg(F.max_by("earlier", "count").alias("earlier"))
        with temporary(closest.select("earlier", "later"), "closest") as closest:
            matched = _matched(closest, docs, percent)

        rows = met.filter("word is not null").select(F.col("later").alias("line"), "n", "place", "sketch", "word")
        left = rows.join(matched, "line", "left_anti")
        pairs = left.alias("y").join(rows.alias("x"), sharing).select(F.col("x.line").alias("earlier"), F.col("y.line").alias("later"))
        pairs = pairs.union(ends.select("earlier", "later").join(matched, F.col("later") == F.col("line"), "left_anti")).distinct()
        with temporary(pairs, "others") as others:
            matched = matched.union(_matched(others, docs, percent))

    place = F.struct("doc_id", "line_no")
    repeats = lines.groupBy("set_id").agg(F.min(place).alias("line"), F.count("*").alias("times"))
    repeats = repeats.join(matched.withColumn("all", F.lit(True)), "line", "left").filter("all or times > 1")
    removed = lines.select("set_id", "doc_id", "line_no").join(repeats, "set_id").filter(F.col("all").isNotNull() | (place != F.col("line")))
    removed = removed.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))

    joined = docs.join(removed, F.col("doc_id") == F.col("_doc"), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    gone = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))
    return joined.withColumns({"text": text, "removed_lines": gone}).drop("_doc", "_gone")
