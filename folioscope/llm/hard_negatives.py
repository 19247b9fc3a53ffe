"""Hard negatives of embeddings: rows of another label that score just below a positive.

All rows lie in an inverted multi-index. A codebook for each half of the vectors names the
cell of a row, so a few centres span many cells. No row of a cell can score more with a query than
its two centres do, plus what the radii of their regions allow. A query takes the cells in the order of
that bound from a heap over both codebooks and stops when the bound of the next cell proves that
its answer is complete. Cells are read in rounds of growing size, each of them one Spark job
over the cells asked for, so results are exact and nothing but the codebooks passes through the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.tables import drawn, stored

#: Rows that the codebooks are fitted on, rows of an average cell, and most centres of a codebook.
FIT_ROWS, CELL_ROWS, MOST_CENTRES = 50_000, 256, 256
#: Rows of a cell and queries that are scored together, and rows that a query reads in its first round.
PIECE_ROWS, BLOCK_QUERIES, FIRST_ROWS = 8192, 2048, 8192
GROWTH = 8
_FAR = 1 << 62
_WINDOWS = "array<struct<low: bigint, high: bigint>>"


@dataclass
class Codebooks:
    """Centres and radii of both halves, and the number of rows in each cell."""

    centres: list[np.ndarray]
    radii: list[np.ndarray]
    sizes: np.ndarray

    def cells(self, query: np.ndarray, highest: int) -> Iterator[tuple[float, int, int]]:
        """Bound, cell and size of all cells with rows that may score ``highest`` or less, by falling bound."""
        upper, lower = [], []
        for side, centres, radii in zip(np.split(query, [self.centres[0].shape[1]]), self.centres, self.radii):
            score, reach = centres @ side, np.sqrt(side @ side) * radii
            slack = 1e-9 * (np.abs(score) + reach + 1)
            upper.append(score + reach + slack)
            lower.append(score - reach - slack)
        first, second = (np.argsort(-bound) for bound in upper)
        a, b = upper[0][first].tolist(), upper[1][second].tolist()
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            x, y = int(first[i]), int(second[j])
            if self.sizes[x, y] and lower[0][x] + lower[1][y] <= highest:
                yield -bound, x * len(second) + y, int(self.sizes[x, y])


def _centres(points: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` regions (fewer for fewer points) by Lloyd's steps."""
    chosen = np.unique(points, axis=0)
    centres = np.random.default_rng(11).permutation(chosen)[:count].astype(float)
    for _ in range(steps):
        near = _nearest(points, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point, and the distance to it."""
    near = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
    return near, np.sqrt(((points - centres[near]) ** 2).sum(axis=1))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def build_index(rows: DataFrame, width: int) -> tuple[DataFrame, Codebooks]:
    """``id, label, vector, cell, piece`` of every row, and the codebooks."""
    total = rows.count()
    count = int(np.clip(round((total / CELL_ROWS) ** 0.5), 1, MOST_CENTRES))
    sample = np.array([row.vector for row in drawn(rows.withColumnRenamed("id", "doc_id"), FIT_ROWS, total).select("vector").toLocalIterator()])
    sample = sample.reshape(-1, width).astype(float) if len(sample) else np.zeros((1, width))
    half = width // 2
    centres = [_centres(part, count) for part in (sample[:, :half], sample[:, half:])]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(2), width).astype(float)
            (a, far_a), (b, far_b) = _nearest(points[:, :half], centres[0]), _nearest(points[:, half:], centres[1])
            added = [pa.array((a * len(centres[1]) + b).astype(np.int32)), pa.array(far_a), pa.array(far_b)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], ["id", "label", "vector", "cell", "far_a", "far_b"])

    schema = "id long, label long, vector array<long>, cell int, far_a double, far_b double"
    placed = stored(rows.select("id", "label", "vector").mapInArrow(place, schema), "placed")
    sizes, radii = np.zeros((len(centres[0]), len(centres[1])), np.int64), [np.zeros(len(side)) for side in centres]
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far_a").alias("far_a"), F.max("far_b").alias("far_b"))
    for row in cells.collect():  # MOST_CENTRES squared at most
        a, b = divmod(row.cell, len(centres[1]))
        sizes[a, b] = row.n
        radii[0][a], radii[1][b] = max(radii[0][a], row.far_a), max(radii[1][b], row.far_b)
    piece = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PIECE_ROWS)).cast("int").alias("piece")
    index = placed.join(cells.select("cell", "n"), "cell").select("id", "label", "vector", "cell", piece)
    return index, Codebooks(centres, radii, sizes)


def _scored(asked: pa.Table, rows: pa.Table, first: int) -> pa.Table:
    """The ``first`` rows of a piece in each window of each query."""
    names = ["query", "window", "score", "id"]
    if not (asked.num_rows and rows.num_rows):
        return pa.table({name: pa.array([], pa.int32() if name == "window" else pa.int64()) for name in names})
    width = len(rows.column("vector")[0])
    left, right = (_matrix(table.column("vector").combine_chunks(), width) for table in (asked, rows))
    if width * float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) < 2**53:
        left, right = left.astype(float), right.astype(float)  # exact, and much faster than whole numbers
    queries, ids = asked.column("query").to_numpy(), rows.column("id").to_numpy()
    own, labels, same = asked.column("label").to_numpy(), rows.column("label").to_numpy(), asked.column("same").to_numpy()
    windows = asked.column("windows").combine_chunks()
    owner, flat = np.repeat(np.arange(len(queries)), windows.value_lengths().to_numpy()), windows.flatten()
    low, high = (flat.field(name).to_numpy() for name in ("low", "high"))
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    found = [[] for _ in names]
    for start in range(0, len(queries), max(1, (1 << 21) // len(ids))):
        part = slice(start, start + max(1, (1 << 21) // len(ids)))
        scores = (left[part] @ right.T).astype(np.int64)
        fits = ((own[part, None] == labels) == same[part, None]) & (queries[part, None] != ids)
        mine = np.flatnonzero((owner >= part.start) & (owner < part.stop))
        least, most = np.full(len(scores), _FAR), np.full(len(scores), -_FAR)
        np.minimum.at(least, owner[mine] - start, low[mine])
        np.maximum.at(most, owner[mine] - start, high[mine])
        a, b = np.nonzero(fits & (scores >= least[:, None]) & (scores <= most[:, None]))
        order = np.lexsort((ids[b], -scores[a, b], a))
        a, b = a[order], b[order]
        value = scores[a, b]
        for n in range(number[mine].max(initial=-1) + 1):
            window = mine[number[mine] == n]
            lowest, highest = np.full(len(scores), _FAR), np.full(len(scores), -_FAR)
            lowest[owner[window] - start], highest[owner[window] - start] = low[window], high[window]
            inside = np.flatnonzero((value >= lowest[a]) & (value <= highest[a]))
            taken = inside[np.arange(len(inside)) - np.searchsorted(a[inside], a[inside]) < first]
            for column, values in zip(found, (queries[start + a[taken]], np.full(len(taken), n, np.int32), value[taken], ids[b[taken]])):
                column.append(values)
    return pa.table({name: np.concatenate(column) for name, column in zip(names, found)})


def best_in_windows(index: DataFrame, books: Codebooks, queries: DataFrame, first: int) -> DataFrame:
    """``query, window, score, id, rank``: the ``first`` rows in each score window of each query.

    ``queries`` has ``query, label, vector, same, windows``; ``same`` asks for rows of the query's
    label, else for those of other labels. Higher scores come first, then smaller ids. The
    row whose id is the query's takes no part.
    """
    windows = F.col("windows").cast(_WINDOWS).alias("windows")
    queries = stored(queries.select("query", "label", "vector", "same", windows, F.lit(0).alias("read")), "queries")
    place = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    best, most = None, FIRST_ROWS

    def next_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = []
            for query, vector, spans, read in zip(*(column.to_pylist() for column in batch.columns)):
                spans, rows = [s for s in spans if s["low"] <= s["high"]], 0
                ahead = books.cells(np.array(vector, float), max((s["high"] for s in spans), default=-_FAR))
                lowest = min((s["low"] for s in spans), default=_FAR)
                for bound, cell, size in islice(ahead, read, None):
                    if rows >= most or bound < lowest:
                        break
                    asked.append((query, cell, -(-size // PIECE_ROWS)))
                    rows += size
            columns = zip(*asked) if asked else [[]] * 3
            arrays = [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["query", "cell", "pieces"])

    while True:
        asked = queries.select("query", "vector", "windows", "read").mapInArrow(next_cells, "query long, cell int, pieces int")
        asked = stored(asked, "asked")
        if asked.isEmpty():
            break
        blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
        left = asked.join(blocks, "cell").join(queries, "query").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        left = left.withColumn("block", F.pmod(F.xxhash64("query"), F.col("blocks")).cast("int"))
        right = index.join(blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        keys = ["cell", "piece", "block"]
        left = left.select(*keys, "query", "label", "vector", "same", "windows").groupBy(*keys)
        found = left.cogroup(right.select(*keys, "id", "label", "vector").groupBy(*keys)).applyInArrow(
            lambda asked, rows: _scored(asked, rows, first), "query long, window int, score long, id long"
        )
        found = found if best is None else found.union(best.drop("rank"))
        best = stored(found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= first), "best")
        least = best.filter(F.col("rank") == first).groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("least"))
        more = asked.groupBy("query").agg(F.count("*").cast("int").alias("more"))
        # A window that is full takes only rows that score as high as its last one.
        raised = F.transform(
            "windows",
            lambda w, i: F.struct(F.greatest(w["low"], F.try_element_at("least", i)).alias("low"), w["high"].alias("high")),
        )
        waiting = queries.join(more, "query").join(least, "query", "left")
        waiting = waiting.select("query", "label", "vector", "same", raised.alias("windows"), (F.col("read") + F.col("more")).alias("read"))
        queries, most = stored(waiting, "queries"), most * GROWTH
    return best if best is not None else index.sparkSession.createDataFrame([], "query long, window int, score long, id long, rank int")


def hard_negatives(
    vectors: DataFrame,
    anchors_every: int = 50,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Takes ``vec_id, embedding, label``. Anchors are the rows whose id is divisible by ``anchors_every``. A score is the
    inner product of two vectors in steps of 1/256. An anchor's positives are its best rows of the same
    label; each has the best rows of other labels that score between the two ``percent`` of it. Equal
    scores go by the smaller id. Rows without an id or label, and those whose vector is null or holds a null
    or non-finite number, take no part. A shorter vector counts as one with zeros at its end. Of
    rows with the same id one takes part. Scores must fit in 64 bits.
    """
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), value.alias("vector"))
    width = max(2, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = stored(rows.withColumn("vector", padded).dropDuplicates(["id"]), "vectors")
    index, books = build_index(rows, width)
    index = stored(index, "index")

    anchors = rows.filter(F.col("id") % anchors_every == 0).withColumnRenamed("id", "query")
    everything = F.array(F.struct(F.lit(-_FAR).alias("low"), F.lit(_FAR).alias("high")))
    near = best_in_windows(index, books, anchors.withColumn("same", F.lit(True)).withColumn("windows", everything), positives)
    low, high = (F.col("score").cast("decimal(20,0)") * share / 100 for share in percent)
    span = F.struct(F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high"))
    spans = near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", span.alias("span")))).alias("spans"))
    asked = anchors.join(spans, "query").withColumn("same", F.lit(False)).withColumn("windows", F.col("spans.span"))
    found = best_in_windows(index, books, asked, negatives)
    found = found.select("query", (F.col("window") + 1).alias("positive"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    near = near.select("query", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    columns = ["positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return found.join(near, ["query", "positive"]).select(F.col("query").alias("anchor_id"), *columns)
