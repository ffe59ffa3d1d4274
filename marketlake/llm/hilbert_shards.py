"""Shards whose files cover small ranges of several metadata columns at once.

Each dimension is cut at its quantiles into ``2**bits`` steps, and the cells
of that grid are put in the order of a Hilbert curve, which only ever moves
to a neighbouring cell. Documents sorted by their cell and cut into equal
runs therefore span a narrow range of every dimension, and a reader that
filters by any of them skips most files by their minima and maxima.

The documents are never sorted as a whole. There are at most
``2**(bits * dimensions)`` cells, so their sizes give each cell's first
place; within a cell, places are counted in groups of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from marketlake.llm.storage import stored


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of the cell with these ``bits``-bit coordinates."""
    n = len(coordinates)
    turns = [F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)]

    def turn(x: Column, step: Column) -> Column:
        """Undo one rotation of the curve: flip or swap the lower bits."""
        low, other = step["q"] - 1, F.get(x, step["i"])
        hit = other.bitwiseAND(step["q"]) != 0
        flip = F.when(hit, low).otherwise(0)
        swap = F.when(hit, 0).otherwise(x[0].bitwiseXOR(other).bitwiseAND(low))
        own = lambda k: F.when(k == 0, flip.bitwiseXOR(swap)).when(k == step["i"], swap).otherwise(0)
        return F.transform(x, lambda v, k: v.bitwiseXOR(own(k)))

    def xor(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a.bitwiseXOR(b))

    x = F.array(*[c.cast("int") for c in coordinates])
    x = F.aggregate(F.array(*turns), x, turn) if turns else x
    gray = F.transform(x, lambda _, k: xor(F.slice(x, 1, k + 1)))
    masks = F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]) if bits > 1 else F.array().cast("array<int>")
    last = F.transform(masks, lambda q: F.when(xor(x).bitwiseAND(q) != 0, q - 1).otherwise(0))
    places = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
    code = F.transform(gray, lambda v: v.bitwiseXOR(xor(last)))
    return F.aggregate(places, F.lit(0).cast("long"), lambda a, s: a * 2 + (F.get(code, s["i"]).bitwiseAND(s["q"]) != 0).cast("long"))


def _as_numbers(docs: DataFrame, dimensions: list[str]) -> list[Column]:
    """Each dimension as a number that keeps its order. Text counts by its first
    bytes after the prefix that all values share."""
    texts = [d for d in dimensions if isinstance(docs.schema[d].dataType, StringType)]
    ends = docs.agg(*[f(docs[d]).alias(f"{f.__name__} {d}") for d in texts for f in (F.min, F.max)]).first() if texts else {}
    numbers = []
    for d in dimensions:
        if d in texts:
            pairs = zip((ends[f"min {d}"] or "").encode(), (ends[f"max {d}"] or "").encode())
            shared = next((k for k, (a, b) in enumerate(pairs) if a != b), 0)
            piece = F.rpad(F.hex(F.substring(F.encode(docs[d], "UTF-8"), shared + 1, 6)), 12, "0")
            numbers.append(F.conv(piece, 16, 10).cast("double"))
        elif isinstance(docs.schema[d].dataType, NumericType):
            numbers.append(docs[d].cast("double"))
        else:
            numbers.append(F.unix_micros(docs[d].cast("timestamp")).cast("double"))
    return numbers


def hilbert_shards(
    docs: DataFrame,
    dimensions: list[str],
    shards: int = 24,
    bits: int = 4,
    keep_rows: bool = False,
    group_rows: int = 20_000,
) -> DataFrame:
    """Deal the documents to shards along a Hilbert curve over ``dimensions``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``curve_index``, ``shard`` (from 0) and ``slot`` (from 0,
    without gaps); with ``keep_rows`` also the document as a struct ``row``.
    Shards differ by at most one row.

    A NULL text has no bytes. NULL in a dimension counts as its lowest value.
    Repeated rows each take a slot. Fewer rows than shards leave some shards
    empty; an empty table gives no rows. Dimensions may be text, numbers or
    times, and other columns are ignored.
    """
    numbers, steps = _as_numbers(docs, dimensions), 1 << bits
    quantiles = [F.percentile_approx(v, [k / steps for k in range(1, steps)], 10_000).alias(str(i)) for i, v in enumerate(numbers)]
    cuts = [sorted(set(c or [])) for c in docs.agg(*quantiles).first()]
    steps_up = [[(v > c).cast("int") for c in own] for v, own in zip(numbers, cuts)]
    axes = [F.coalesce(reduce(lambda a, b: a + b, up), F.lit(0)) if up else F.lit(0) for up in steps_up]
    cell = reduce(lambda a, b: a * steps + b, axes, F.lit(0).cast("long"))
    mix = F.xxhash64(docs["doc_id"], *[docs[d] for d in dimensions])

    cells = docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("in_cell"))
    n = len(dimensions)
    coordinates = [F.shiftright("cell", bits * (n - 1 - i)).bitwiseAND(F.lit(steps - 1)) for i in range(n)]
    cells = stored(cells).withColumn("curve_index", hilbert_index(coordinates, bits))
    along = Window.orderBy("curve_index")  # a row per cell, at most 2**(bits * dimensions)
    cells = cells.withColumn("cell_start", F.sum("in_cell").over(along) - F.col("in_cell"))
    cells = cells.withColumn("all_rows", F.sum("in_cell").over(Window.partitionBy()))
    cells = stored(cells.withColumn("groups", F.ceil(F.col("in_cell") / group_rows)))

    text = F.coalesce(docs["text"], F.lit(""))
    row = docs.select(
        docs["doc_id"],
        (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        cell.alias("cell"),
        mix.alias("mix"),
        *([F.struct(*[docs[c] for c in docs.columns]).alias("row")] if keep_rows else []),
    )
    grouped = row.join(F.broadcast(cells), "cell").withColumn("group", F.pmod("mix", "groups"))
    counts = docs.select(cell.alias("cell"), mix.alias("mix")).join(F.broadcast(cells.select("cell", "groups")), "cell")
    counts = counts.groupBy("cell", F.pmod("mix", "groups").alias("group")).agg(F.count("*").alias("in_group"))
    in_order = Window.partitionBy("cell").orderBy("group")
    counts = counts.withColumn("group_start", F.sum("in_group").over(in_order) - F.col("in_group")).drop("in_group")

    place = F.row_number().over(Window.partitionBy("cell", "group").orderBy("doc_id", "text_crc32", "size")) - 1
    ranked = grouped.withColumn("in_order", place).join(counts, ["cell", "group"])
    ranked = ranked.withColumn("rank", F.col("cell_start") + F.col("group_start") + F.col("in_order"))
    ranked = ranked.withColumn("shard", F.expr(f"(rank * {shards}) div all_rows").cast("int"))
    first = F.expr(f"(shard * all_rows + {shards - 1}) div {shards}")
    columns = ["doc_id", "size", "text_crc32", "curve_index", "shard", (F.col("rank") - first).alias("slot")]
    return ranked.select(*columns, *(["row"] if keep_rows else []))


def write_hilbert_files(docs: DataFrame, path: str, dimensions: list[str], shards: int = 24, bits: int = 4) -> None:
    """Write the documents as Parquet folders ``shard=0``, ``shard=1``, ...,
    each sorted along the curve so that row groups are narrow as well."""
    dealt = hilbert_shards(docs, dimensions, shards, bits, keep_rows=True)
    rows = dealt.select(F.col("shard").alias("hilbert shard"), "slot", "row").repartition("hilbert shard")
    rows = rows.sortWithinPartitions("hilbert shard", "slot").select("row.*", F.col("hilbert shard"))
    rows.withColumnRenamed("hilbert shard", "hilbert_shard").write.partitionBy("hilbert_shard").parquet(path)
