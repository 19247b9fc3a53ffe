"""Shards laid out along a Hilbert curve through document metadata.

Language, source and text size are each cut into a few steps that keep their order. Documents in order
of their cell's place on the curve are then cut into runs of equal row counts, so
that a file holds a compact block of cells and its column ranges prune well for
filters on any of the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.tables import free_name, stored

DIMENSIONS = 3
#: Bytes of text that one task puts in order and writes as a file, about.
RUN_BYTES = 32 << 20
#: What a document counts besides its text, so that many short ones are spread too.
ROW_BYTES = 100
#: What the shards add to the columns of a document.
ADDED = ("n_bytes", "cell", "run", "shard", "slot")


def hilbert_index(steps: list[Column], bits: int) -> Column:
    """Place of a cell on the Hilbert curve of a cube with ``2**bits`` steps a side.

    At each level the curve visits the eight octants in Gray-code order, turned and
    mirrored by where it enters (``entry``) and leaves (``axis``) the octant above.
    """
    n = DIMENSIONS

    def ones(w: int) -> int:
        return (~w & (w + 1)).bit_length() - 1

    gray = [w ^ (w >> 1) for w in range(2**n)]
    entries = F.array(*[F.lit(0 if w == 0 else gray[2 * ((w - 1) // 2)]) for w in range(2**n)])
    turns = F.array(*[F.lit(0 if w == 0 else ones(w - 1 + w % 2) % n) for w in range(2**n)])
    places = F.array(*[F.lit(gray.index(g)) for g in range(2**n)])

    def rotated(value: Column, by: Column) -> Column:
        """``value``, of n bits, rotated left by 0 to n places."""
        wide = value * F.pow(F.lit(2), by).cast("int")
        return wide.bitwiseAND(2**n - 1).bitwiseOR(F.floor(wide / 2**n).cast("int"))

    def level(state: Column, bit: Column) -> Column:
        octant = sum(
            (F.floor(step / F.pow(F.lit(2), bit)).cast("int") % 2 * 2**i for i, step in enumerate(steps)), F.lit(0)
        )
        turned = rotated(octant.bitwiseXOR(state.entry), (2 * n - 1 - state.axis) % n)
        place = F.get(places, turned)
        return F.struct(
            (state["index"] * 2**n + place).cast("long").alias("index"),
            state.entry.bitwiseXOR(rotated(F.get(entries, place), (state.axis + 1) % n)).cast("int").alias("entry"),
            ((state.axis + F.get(turns, place) + 1) % n).cast("int").alias("axis"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    return F.aggregate(F.sequence(F.lit(bits - 1), F.lit(0)), start, level, lambda state: state["index"])


def ranked_step(docs: DataFrame, name: str, steps: int) -> Column:
    """Step of a text column, from 1 to ``steps`` - 1 in the order of its values and with about equal row counts; 0 for null."""
    counts = docs.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0]
    before = F.sum("n").over(Window.orderBy(name)) - F.col("n")  # a row per value
    cut = counts.select(name, F.floor((before + F.col("n") / 2) * (steps - 1) / F.lit(total)).alias("step"))
    lasts = {row.step: row.last for row in cut.groupBy("step").agg(F.max(name).alias("last")).collect()}
    step = F.when(F.col(name).isNull(), 0)
    for i in sorted(lasts):
        step = step.when(F.col(name) <= lasts[i], int(i) + 1)
    return step.otherwise(steps - 1).cast("int")


def added_names(columns: list[str]) -> dict[str, str]:
    """Name of each added column: its own, with underscores behind it if a document has such a column already."""
    return {name: free_name(name, columns) for name in ADDED}


def hilbert_shards(docs: DataFrame, shards: int = 8, bits: int = 4, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Add ``n_bytes`` (of the text), ``cell``, ``run``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0) to each document.

    Needs the columns ``doc_id, text, lang, source``. Whole documents pass through a single shuffle and keep
    all their columns as they are; an added column whose name is taken is called as ``added_names`` says. A run is a stretch of the curve with about ``run_bytes`` bytes, which one task puts in
    order. Row counts of shards differ by one at most. Nulls form steps of their own (no text
    has size 0). Repeated rows each get a slot, in any order among themselves. An empty table stays empty.
    """
    most = 2**bits - 1
    size = F.octet_length(F.coalesce("text", F.lit("")))
    steps = [
        ranked_step(docs, "lang", most + 1),
        ranked_step(docs, "source", most + 1),
        F.least(F.floor(F.log2(size + 1) * 0.75), F.lit(most)).cast("int"),
    ]
    placed = docs.select(
        F.struct(*docs.columns).alias("document"), "doc_id", size.alias("n_bytes"), hilbert_index(steps, bits).alias("cell")
    )
    known = stored(placed.select("doc_id", "cell", (F.col("n_bytes") + ROW_BYTES).cast("long").alias("bytes")), "cells")
    # A cell may hold any share of the documents, so a large one is cut into pieces by the ids.
    cells = known.groupBy("cell").agg((F.sum("bytes") / run_bytes + 1).cast("long").alias("pieces"))
    piece = F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    cells = stored(cells, "pieces")  # at most 8**bits rows
    groups = known.join(F.broadcast(cells), "cell").groupBy("cell", piece.alias("piece"))
    groups = groups.agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    before = Window.orderBy("cell", "piece").rowsBetween(Window.unboundedPreceding, -1)  # a row per cell and per run at most
    groups = groups.select(
        "cell",
        "piece",
        F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / run_bytes).cast("int").alias("run"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
    )
    groups = stored(groups.withColumn("start", F.min("start").over(Window.partitionBy("run"))), "runs")
    # The groups grow with the text, so Spark decides by their size whether to broadcast them.
    placed = placed.join(F.broadcast(cells), "cell").withColumn("piece", piece).join(groups, ["cell", "piece"])
    within = F.row_number().over(Window.partitionBy("run").orderBy("cell", "piece", "doc_id")) - 1
    placed = placed.withColumn("place", F.col("start") + within)
    # Shard s takes the places from ceil(s * rows / shards) up to the next shard's first.
    rows = known.count()
    placed = placed.withColumn("shard", F.expr(f"int(place * {shards} div {max(rows, 1)})"))
    placed = placed.withColumn("slot", F.expr(f"place - (shard * {rows}L + {shards - 1}) div {shards}"))
    added = [F.col(name).alias(free) for name, free in added_names(docs.columns).items()]
    return placed.select("document.*", *added)


def write_shards(docs: DataFrame, path: str, shards: int = 8, bits: int = 4, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Write whole documents as Parquet files under ``path`` and return them as read back.

    Each shard is a folder with a file for each run, in the order of the slots. The columns are those of ``hilbert_shards``.
    """
    placed = hilbert_shards(docs, shards, bits, run_bytes)
    names = added_names(docs.columns)
    folders = [names["shard"], names["run"]]
    placed.sortWithinPartitions(*folders, names["slot"]).write.partitionBy(*folders).parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)
