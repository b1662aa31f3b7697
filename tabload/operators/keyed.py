"""The keyed table: one row per ``row_key`` and one struct column per family.

The stored shape is ``row_key STRING`` followed by a ``STRUCT`` per column
family whose fields are the family's qualifiers.  A null struct means the
family is absent from that row, a null field means that cell is absent, and
``''`` is a real cell.

Row keys are ordered by their unsigned UTF-8 bytes, which is Spark's default
string ordering, so ``'10' < '9'`` and ``'Z' < 'a'``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabload.functions.fields import CELL_QUALIFIERS
from tabload.operators.grouping import merge_groups

KEY = "row_key"
WRITE_FAMILY = "colfamily"

#: Holds the write position of a row's last streamed record; not a family.
POSITION_COLUMN = "_write_pos"

# Families of the traffic table and their qualifiers, as stored.
DEFAULT_FAMILIES: dict[str, tuple[str, ...]] = {
    "colfamily": CELL_QUALIFIERS,
    "tags": ("label", "source"),
}

Families = Mapping[str, Sequence[str]]


def family_type(qualifiers: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(q, T.StringType(), True) for q in qualifiers])


def table_schema(families: Families = DEFAULT_FAMILIES) -> T.StructType:
    fields = [T.StructField(KEY, T.StringType(), True)]
    fields += [T.StructField(f, family_type(q), True) for f, q in families.items()]
    return T.StructType(fields)


def families_of(table: DataFrame) -> dict[str, tuple[str, ...]]:
    """Families and qualifiers of a stored table, read from its schema."""
    out = {}
    for field in table.schema.fields:
        if isinstance(field.dataType, T.StructType) and field.name not in (KEY, POSITION_COLUMN):
            out[field.name] = tuple(f.name for f in field.dataType.fields)
    return out


def assign_row_key(records: DataFrame, key: str = "time", max_bytes: int = 32767) -> DataFrame:
    """Rename ``key`` to ``row_key``, failing on an empty key or one over ``max_bytes`` UTF-8 bytes."""
    k = F.col(key)
    ok = (k != F.lit("")) & (F.octet_length(k) <= F.lit(max_bytes))
    message = F.lit(f"a row key is empty or longer than {max_bytes} bytes")
    checked = records.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
    return checked.withColumnRenamed(key, KEY)


def pack_family(records: DataFrame, family: str = WRITE_FAMILY,
                qualifiers: Sequence[str] = CELL_QUALIFIERS,
                key: str = "time", keep: Sequence[str] = ()) -> DataFrame:
    """Key each record and group its cells under one family struct."""
    return records.select(
        F.col(key).alias(KEY), *keep, F.struct(*[F.col(q) for q in qualifiers]).alias(family)
    )


def last_written(records: DataFrame, key: str | Sequence[str], order: Sequence[str],
                 values: Sequence[str]) -> DataFrame:
    """Per key, the values of the record that is last in ``order``.

    A grouped max over ``struct(order..., values...)``: Spark combines it on
    the map side before the shuffle, so a key held by a third of all records
    becomes one row per task before anything moves.  ``order`` must make
    records unique within a key for the result to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(
        *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
        *[F.col(c) for c in values],
    )
    return merge_groups(records, keys, order, _last=(F.max, packed)).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in values]
    )


def flat_columns(families: Families = DEFAULT_FAMILIES, primary: str = WRITE_FAMILY) -> list[Column]:
    """Cells as flat columns: the primary family's qualifiers bare, others ``family_qualifier``."""
    cols = []
    for family, qualifiers in families.items():
        for q in qualifiers:
            name = q if family == primary else f"{family}_{q}"
            cols.append(F.col(f"{family}.{q}").alias(name))
    return cols


def flatten_table(table: DataFrame, families: Families = DEFAULT_FAMILIES,
                  primary: str = WRITE_FAMILY) -> DataFrame:
    """One flat row per row key; absent families and cells stay null."""
    return table.select(KEY, *flat_columns(families, primary))


def table_cells(table: DataFrame, families: Families = DEFAULT_FAMILIES) -> DataFrame:
    """One row per non-null cell: row_key, family, qualifier, value.

    A null family or a null cell gives no row; ``''`` is a cell. The cells of a
    row come in order of family and qualifier.
    """
    entries = [
        F.struct(F.lit(f).alias("family"), F.lit(q).alias("qualifier"), F.col(f"{f}.{q}").alias("value"))
        for f in sorted(families)
        for q in sorted(families[f])
    ]
    return (
        table.select(KEY, F.inline(F.array(*entries)))
        .where(F.col("value").isNotNull())
    )


def encode_cells(cells: DataFrame) -> DataFrame:
    """Cells as UTF-8 bytes; a string's bytes are taken as stored, with no re-encoding."""
    return cells.select(*[F.col(c).cast("binary").alias(c) for c in (KEY, "family", "qualifier", "value")])


def _written_cells(fams: Families, updates: DataFrame, family: str) -> list[str]:
    """The cells of ``family`` that ``updates`` have, all of which the table must know."""
    if family not in fams:
        raise ValueError(f"the table has no column family {family!r}; it has {sorted(fams)}")
    written = updates.schema[family].dataType.names
    if not set(written) <= set(fams[family]):
        raise ValueError(f"the column family {family!r} has no cells {sorted(set(written) - set(fams[family]))}")
    return written


def merge_family(table: DataFrame, updates: DataFrame, family: str = WRITE_FAMILY,
                 position: str | None = None, ordered: bool = True) -> DataFrame:
    """Upsert one family: each update row replaces all cells of ``family`` for its key.

    ``table`` holds ``row_key`` and one struct per family (unique keys).
    ``updates`` holds ``row_key`` and ``family`` (unique keys).  New keys get
    null in the other families; existing keys keep them, and any other column
    that the updates lack.
    So do cells of ``family`` that the updates have no field for.

    When ``position`` names a column present on both sides, an update only
    wins over a stored family written at a greater position; the stored value
    keeps the position of its write.  This makes repeated or out-of-order
    application of the same updates give the same table.

    The result is range partitioned and sorted by row key: the union of both
    inputs is shuffled once by key range and reduced in place, so the table
    crosses the network once per merge and comes out ready to be written in
    key order.  To find the ranges, Spark computes both inputs an extra time.
    With ``ordered=False`` the rows are spread by the hash of their key
    instead, which spares that and suits a result that is joined by key.
    """
    fams = families_of(table)
    written = _written_cells(fams, updates, family)
    untouched = [q for q in fams[family] if q not in written]
    extra = [position] if position else []
    if position and position not in table.columns:
        table = table.withColumn(position, F.lit(None).cast(updates.schema[position].dataType))
    kept = [c for c in table.columns if c not in (KEY, *fams, *extra)]
    t = table.select(KEY, *fams, *kept, *extra, F.lit(0).alias("_src"))
    upd_cols = []
    for f in fams:
        if f == family:
            upd_cols.append(F.struct(*[F.col(f"{f}.{q}") if q in written else F.lit(None).cast("string").alias(q) for q in fams[f]]).alias(f))
        else:
            upd_cols.append(F.lit(None).cast(family_type(fams[f])).alias(f))
    brought = [c for c in kept if c in updates.columns]
    upd_cols += [(F.col(c) if c in brought else F.lit(None)).cast(table.schema[c].dataType).alias(c) for c in kept]
    u = updates.select(KEY, *upd_cols, *extra, F.lit(1).alias("_src"))
    both = t.unionByName(u)
    if position:
        rank = F.struct(F.col(position).isNotNull().alias("_known"), F.col(position).alias("_pos"))
    else:
        rank = F.col("_src")
    both = both.withColumn("_rank", rank)
    aggs = []
    for f in fams:
        if f == family:
            aggs.append(F.max_by(f, "_rank").alias(f))
        else:
            aggs.append(F.max_by(f, -F.col("_src")).alias(f))
    aggs += [F.max_by(c, F.col("_src") if c in brought else -F.col("_src")).alias(c) for c in kept]
    if position:
        aggs.append(F.max_by(position, "_rank").alias(position))
    aggs += [F.max_by(f"{family}.{q}", -F.col("_src")).alias(f"_stored_{q}") for q in untouched]
    spread = both.repartitionByRange(F.col(KEY)) if ordered else both.repartition(F.col(KEY))
    merged = spread.groupBy(KEY).agg(*aggs)
    for q in untouched:
        cell = F.col(family).withField(q, F.col(f"_stored_{q}"))
        merged = merged.withColumn(family, cell).drop(f"_stored_{q}")
    return merged.sortWithinPartitions(KEY) if ordered else merged


def merge_versions(table: DataFrame, updates: DataFrame, version: str, family: str = WRITE_FAMILY, order: Sequence[str] = (), share: Column | None = None, shares: int = 1) -> DataFrame:
    """Upsert one family many times in one pass, keeping every state that a row goes through.

    ``updates`` holds ``row_key``, ``family`` and the number ``version``. Of several rows
    with the same key and version the last in ``order`` counts. ``table`` has that column too, with smaller numbers. The rows of
    each version are those that :func:`merge_family` would leave after it. They come with
    ``replaced_in``, the version that replaced them, or 0 if none did, so that each state
    is moved and written once, however many versions it is part of.

    ``share``, a number below ``shares`` that follows from the key, says which rows are
    merged together. Without it Spark cuts the keys into ranges, for which it computes
    all rows twice or more.
    """
    fams = families_of(table)
    written = _written_cells(fams, updates, family)
    cells = F.struct(*[F.col(f"{family}.{q}") if q in written else F.lit(None).cast("string").alias(q) for q in fams[family]])
    others = [c for c in table.columns if c not in (KEY, family, version)]
    both = table.unionByName(updates.select(KEY, cells.alias(family), version, *order), allowMissingColumns=True)
    # The stored row of a key comes first.
    if share is None:
        both, groups = both.repartitionByRange(F.col(KEY)), [KEY]
    else:
        both, groups = both.withColumn("_share", share).repartitionById(shares, F.col("_share")), ["_share", KEY]
    states = Window.partitionBy(*groups).orderBy(version, *order)
    kept = {c: F.first(c).over(states) for c in others}
    for q in fams[family]:
        if q not in written:
            kept[family] = kept.get(family, F.col(family)).withField(q, F.first(f"{family}.{q}").over(states))
    merged = both.withColumns(kept | {"replaced_in": F.lead(version).over(states)})
    # What the same version replaces is no state. Copies of a stored row become one row, as in any other merge.
    merged = merged.where(~F.col("replaced_in").eqNullSafe(F.col(version))).drop(*order, "_share")
    return merged.fillna(0, ["replaced_in"])


def in_key_order(table: DataFrame) -> DataFrame:
    """Range partition by row key and sort each partition, for ordered files."""
    return table.repartitionByRange(F.col(KEY)).sortWithinPartitions(KEY)
