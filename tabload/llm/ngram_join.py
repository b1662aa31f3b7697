"""Join of documents whose sets of word n-grams are similar, by prefix filtering.

Every document's distinct n-grams are put in one global order, rare ones first.
Two sets can only reach the wanted Jaccard similarity if they share an n-gram
among the first few of each, so only those prefixes are joined. Lengths,
positions and counts by hash range rule out most pairs that meet; each pair left
is verified once, on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabload.llm.components import connected_components
from tabload.llm.storage import SharedTables
from tabload.llm.words import Words, chunks, mix

#: N-grams are counted by this many leading hash bits. The counts only decide
#: which n-grams come first, so a shared counter costs time and never a link.
RARITY_BITS = 20

#: Turns in which each n-gram's sets are compared with one of them only.
STAR_TURNS = 3

#: All n-grams are first moved in this many parts, so that shuffles hold only one of them at a time.
PARTS = 4

#: Hash ranges whose n-gram counts bound the overlap of two sets, as a power of two.
RANGE_BITS = 7


def _gram_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    grams, begin = Words(batch["text"]).shingles(size)
    for a, b in zip(begin, begin[1:], strict=False):
        yield np.unique(grams[a:b])


def _rarity(docs: DataFrame, size: int, tables: SharedTables) -> np.ndarray:
    """How common the n-grams of each hash bucket are, on a logarithmic scale of one byte."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, dtype=np.int64)
        for batch in chunks(batches, "text"):
            grams, _ = Words(batch["text"]).shingles(size)
            total += np.bincount((grams >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(total))
        buckets = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(total[buckets])], names=["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.least(F.lit(255), F.log2(F.sum("n")) * 7).cast("short").alias("level"))
    levels = tables.save(sums)
    got = levels.toArrow()
    tables.free(levels)
    out = np.zeros(1 << RARITY_BITS, dtype=np.uint8)
    out[got["bucket"].to_numpy()] = got["level"].to_numpy()
    return out


def _prefixes(docs: DataFrame, size: int, percent: int, tables: SharedTables) -> DataFrame:
    """Per document: the size of its n-gram set, a digest equal for equal sets, its counts by hash range, and its rare-first prefix."""
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, size, tables))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = rarity.value
        for batch in chunks(batches, "text"):
            sizes, one, two, ranges, prefix = [], [], [], [], []
            for grams in _gram_sets(batch, size):
                n = len(grams)
                rare_first = np.argsort(levels[grams >> np.uint64(64 - RARITY_BITS)], kind="stable")
                prefix.append(grams[rare_first[: n - -(-percent * n // 100) + 1]].view(np.int64))
                counts = np.bincount((grams >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=1 << RANGE_BITS)
                # Counts cut to one byte make sets look more alike, never less.
                ranges.append(np.minimum(counts, 127))
                sizes.append(n)
                one.append(grams.sum(dtype=np.uint64))
                two.append(mix(grams, 1).sum(dtype=np.uint64))
            starts = np.concatenate([[0], np.cumsum([len(x) for x in prefix])]).astype(np.int32)
            grams = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(prefix)))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)), pa.array(ranges, pa.list_(pa.int8())), grams],
                names=["id", "n", "digest", "digest2", "ranges", "prefix"],
            )

    return docs.mapInArrow(cut, "id long, n long, digest long, digest2 long, ranges array<tinyint>, prefix array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """The whole n-gram set of each document."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            grams = list(_gram_sets(batch, size))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([x.view(np.int64) for x in grams], pa.list_(pa.int64()))], names=["id", "grams"])

    return docs.mapInArrow(sets, "id long, grams array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int, tables: SharedTables) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    pairs = tables.save(pairs.distinct())
    wanted = tables.save(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    sets = tables.save(_full_sets(docs.join(wanted, "id", "left_semi"), size))
    side = {x: sets.select(F.col("id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab"}
    total = F.size("grams_a") + F.size("grams_b")
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    links = tables.save(pairs.join(side["a"], "a").join(side["b"], "b").where(common * (100 + percent) >= total * percent).select("a", "b"))
    tables.free(pairs, wanted, sets)
    return links


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    A document's set holds its distinct runs of ``size`` words, with A-Z
    lower-cased and words parted by ASCII white space; a shorter text is one run.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set)
    and ``component_id``, the smallest id reachable over links. Equal sets are
    compared once, through the smallest id that has them.

    Null and wordless texts link with nothing. A null id gets a null component.
    Rows that share an id count as one document with several texts. Other
    columns are ignored; an empty table gives an empty result.
    """
    tables = SharedTables(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = tables.save(_prefixes(docs, size, percent, tables))
    classes = tables.save(rows.where("n > 0 AND id IS NOT NULL").groupBy("digest", "digest2", "n").agg(F.min("id").alias("first"), F.count("*").alias("rows")))
    firsts = rows.join(classes.select(F.col("first").alias("id"), "digest", "digest2").distinct(), ["id", "digest", "digest2"], "left_semi")
    entries = firsts.select("id", "n", F.posexplode("prefix").alias("at", "gram")).distinct()

    def possible(a: str, b: str) -> F.Column:
        """Whether two sets can be similar, given their sizes and where they meet first."""
        ends = f"least({a}.n - {a}.at, {b}.n - {b}.at)"
        return F.expr(f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) AND {100 + percent} * {ends} >= {percent} * ({a}.n + {b}.n)")

    def split_grams(entries: DataFrame, read: list[DataFrame], parts: int = 1) -> list[DataFrame]:
        """The entries of n-grams that several groups have; most have one, and only their hashes are moved to see that."""
        found = []
        for part in range(parts):
            some = entries.where(F.pmod("gram", F.lit(parts)) == part) if parts > 1 else entries
            split = tables.save(some.groupBy("gram").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("gram"))
            found.append(tables.save(some.join(split, "gram", "left_semi").select("gram", "id", "n", "at", "group")))
            tables.free(split)
        tables.free(*read)
        return found

    # One set of each n-gram, picked at random, is compared with the others. What that
    # joins needs no more comparisons, so close copies never meet all with all.
    links = None
    read: list[DataFrame] = []  # tables that the entries are read from
    entries = entries.withColumn("group", F.col("id"))
    for turn in range(STAR_TURNS):
        held = split_grams(entries, read, 1 if turn else PARTS)
        entries = reduce(DataFrame.union, held)
        lead = F.min(F.struct(F.xxhash64("gram", "id", F.lit(turn)).alias("order"), "id", "n", "at", "group")).alias("lead")
        stars = entries.join(entries.groupBy("gram").agg(lead), "gram").alias("b").where("b.group <> b.lead.group").where(possible("b.lead", "b"))
        found = _verified(stars.select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")), docs, size, percent, tables)
        links = found if links is None else links.union(found)
        groups = connected_components(links, tables)
        read = [*held, groups]
        joined = groups.select(F.col("node").alias("id"), "component")
        entries = entries.join(joined, "id", "left").select("gram", "id", "n", "at", F.coalesce("component", "id").alias("group"))

    # Sets that are still apart are compared in pairs, where the counts by hash range allow it.
    [entries] = split_grams(entries, read)
    entries = entries.join(rows.join(entries.select("id").distinct(), "id", "left_semi").select("id", "ranges"), "id")
    a, b = entries.alias("a"), entries.alias("b")
    apart = F.aggregate(F.zip_with("a.ranges", "b.ranges", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    total = F.col("a.n") + F.col("b.n")
    meet = F.expr("a.gram = b.gram AND a.group <> b.group AND a.id < b.id") & possible("a", "b") & ((total - apart) * (100 + percent) >= total * (2 * percent))
    links = links.union(_verified(a.join(b, meet).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")), docs, size, percent, tables))

    joined = connected_components(links, tables).withColumnRenamed("node", "first")
    whole = classes.where("rows > 1").join(joined, "first", "left").unionByName(classes.where("rows = 1").join(joined, "first"), allowMissingColumns=True)
    found = tables.save(whole.select("digest", "digest2", F.coalesce("component", "first").alias("component")))
    out = rows.select("id", "n", "digest", "digest2").join(found, ["digest", "digest2"], "left")
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
