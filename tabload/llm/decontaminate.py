"""Benchmark passages inside documents, found by fingerprints of item-sized windows.

Wherever a document shares a run of words with the benchmark, the windows that
would line up with an item of the same length get a 64-bit SimHash. Fingerprints
are cut into one block more than bits may differ, so two that are close enough
agree on a whole block, and joining on blocks misses none. The pairs left are
compared shingle by shingle. Everything runs as built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabload.llm.storage import SharedTables

SHINGLE = 5

#: Fingerprints of window and item may differ in this many of 64 bits. At a
#: similarity of 0.8 they differ in about 10; 17 and more are rare.
RADIUS = 15

#: Documents are searched for benchmark shingles at every fourth word. A changed word
#: spoils five shingles in a row, so a window of five or more shingles that is 0.8
#: similar to an item always shares four neighbouring ones with it.
STEP = 4

_WHITE = " \t\n\x0b\f\r"


def _with_shingles(texts: DataFrame, name: str, step: int = 1) -> DataFrame:
    """Replace ``text`` by the hashes of its lower-cased runs of five words, beginning at every ``step``-th word.

    A shorter text has one hash, for all its words. The words are a column of
    their own so that they are split once per text, not once per run.
    """
    lowered = F.lower(F.coalesce("text", F.lit("")))
    texts = texts.withColumn("words", F.split(F.btrim(lowered, F.lit(_WHITE)), f"[{_WHITE}]+"))
    several = F.transform(F.sequence(F.lit(0), F.size("words") - SHINGLE, F.lit(step)), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE))))
    short = F.when(F.get("words", F.lit(0)) == "", F.array().cast("array<long>")).otherwise(F.array(F.xxhash64("words")))
    return texts.withColumn(name, F.when(F.size("words") >= SHINGLE, several).otherwise(short)).drop("text", "words")


def _fingerprint(shingles: str) -> Column:
    """SimHash: each bit is the one that most shingles have in its place.

    Sixteen sums count four bits each, in lanes of 16 bits.
    """

    def lanes(k: int) -> Column:
        return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, h: total + F.shiftright(h, k).bitwiseAND(F.lit(0x0001000100010001)))

    bits = []
    for k in range(16):
        counts = lanes(k)
        for lane in range(4):
            count = F.shiftright(counts, 16 * lane).bitwiseAND(F.lit(0xFFFF))
            bits.append(F.when(count * 2 > F.size(shingles), F.shiftleft(F.lit(1).cast("long"), 16 * lane + k)).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def _blocks(fingerprint: str) -> Column:
    """The fingerprint in ``RADIUS + 1`` numbered blocks."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*(F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:], strict=False)))


def _similarity(a: str, b: str) -> Column:
    """Shared weight over total weight, a shingle weighing as often as it occurs."""

    def times(shingles: str, shingle: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == shingle))

    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))
    return common / (F.size(a) + F.size(b) - common)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Places where a document holds a benchmark item, exactly or nearly.

    Returns ``doc_id``, ``item_id``, ``first_word``, ``n_words`` and
    ``similarity`` of the best window for each document and item that reach
    ``similarity``; of equal windows the first. Documents without a passage have
    no row.

    Null and wordless texts and items match nothing. An item of fewer than five
    words is found only in a text of just these words. Rows that share a
    ``doc_id`` count as one document with several texts. Other columns are ignored.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = _with_shingles(benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text")), "item").where("size(item) > 0")
    items = tables.save(items.withColumn("item_print", _fingerprint("item")))
    places = tables.save(items.select(F.posexplode("item").alias("at", "shingle"), F.size("item").alias("n")).distinct())
    known = tables.save(places.select("shingle").distinct())

    # The outer form keeps Spark from computing the shingles again in a filter on their number.
    step = STEP if items.where(F.size("item") <= STEP).isEmpty() else 1
    every = _with_shingles(docs, "shingles", step).select("doc_id", F.posexplode_outer("shingles").alias("pos", "shingle"))
    every = every.withColumn("pos", F.col("pos") * step)
    shared = tables.save(every.join(known, "shingle", "left_semi"))
    starts = shared.join(places, "shingle").select("doc_id", (F.col("pos") - F.col("at")).alias("start"), "n")
    starts = tables.save(starts.groupBy("doc_id", "n").agg(F.collect_set("start").alias("starts")))
    whole = tables.save(_with_shingles(docs.join(starts.select("doc_id").distinct(), "doc_id", "left_semi"), "shingles"))
    each = whole.join(starts, "doc_id").select("doc_id", "n", F.explode("starts").alias("start"), "shingles")
    # An item may lack words where the text begins or ends, so windows are cut there.
    each = each.withColumn("end", F.least(F.col("start") + F.col("n"), F.size("shingles"))).withColumn("start", F.greatest("start", F.lit(0)))
    each = each.where(F.col("end") - F.col("start") >= similarity * F.col("n"))
    windows = each.select("doc_id", "n", "start", "end", F.expr("slice(shingles, start + 1, end - start)").alias("part"))
    windows = tables.save(windows.withColumn("print", _fingerprint("part")))

    blocks = windows.select("doc_id", "n", "start", "end", "print", F.posexplode(_blocks("print")).alias("block", "value"))
    item_blocks = items.select("item_id", "item_print", F.size("item").alias("n"), F.posexplode(_blocks("item_print")).alias("block", "value"))
    close = blocks.join(item_blocks, ["n", "block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    close = tables.save(close.select("doc_id", "n", "start", "end", "item_id").distinct())
    scored = close.join(windows, ["doc_id", "n", "start", "end"]).join(items, "item_id").withColumn("similarity", _similarity("part", "item")).where(F.col("similarity") >= similarity)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), F.size("part").alias("n"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).cast("long").alias("first_word"), (F.col("best.n") + SHINGLE - 1).cast("long").alias("n_words"), "best.similarity")
