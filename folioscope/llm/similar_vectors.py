"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, components.

Equal vectors are compared as one. In each of several tables a vector falls into
the bucket named by the signs of its products with random planes; vectors that
share a bucket in any table have their exact cosine taken. Bits per table follow
the number of vectors, so that buckets keep their size, and tables follow from the bits and
the chance of a miss. The tables are gone through a few at a time. Large buckets are split into blocks that are compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.graph import components
from folioscope.llm.tables import stored

BUCKET_VECTORS = 1024
BLOCK_VECTORS = 2048
#: Tables whose buckets are compared in one step: so many at least, and more while the vectors are few.
TABLES_AT_ONCE = 2
COPIES_AT_ONCE = 1_000_000


def table_plan(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits per table and tables, so that a pair at the threshold shares no bucket with chance ``miss`` at most."""
    bits = min(30, max(4, round(math.log2(max(1, vectors) / BUCKET_VECTORS))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - same))


def _matrix(lists: pa.Array, rows: int) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that links lead to from each of n points."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def _linked(classes: DataFrame, dimensions: int, cosine: float, miss: float) -> DataFrame:
    """Rows ``a, b, n``: parts of the number of vectors linked to class ``a``, and a chain of links ``a, b``."""
    n = classes.count()
    bits, tables = table_plan(n, cosine, miss)
    # Products of whole numbers are exact, so that a vector falls into the same buckets whenever it is hashed.
    planes = np.round(np.random.default_rng(3).standard_normal((dimensions, tables * bits)) * 2**10)
    code = "smallint" if bits < 16 else "int"

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2), len(batch))
            signs = (np.round(vectors * 2**24) @ planes > 0).reshape(len(batch), tables, bits)
            codes = (signs @ (1 << np.arange(bits))).astype(np.int16 if bits < 16 else np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(lists.type.value_type))], ["a", "size", "vector", "codes"])

    rows = classes.mapInArrow(hashed, f"a long, size long, vector array<double>, codes array<{code}>")
    large = rows.select(F.posexplode("codes").alias("table", "code")).groupBy("table", "code").agg(F.count("*").alias("members"))
    large = large.filter(F.col("members") > BLOCK_VECTORS).withColumn("blocks", F.ceil(F.col("members") / BLOCK_VECTORS).cast("int"))
    large = stored(large.drop("members"), "buckets")
    block = F.struct("table", "code", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def dealt(first: int, count: int) -> DataFrame:
        """The vectors in the buckets of some of the tables."""
        places = rows.select("*", F.posexplode(F.slice("codes", first + 1, count)).alias("at", "code"))
        places = places.withColumn("table", F.col("at") + first)
        # At most one bucket for every BLOCK_VECTORS vectors of a table is large.
        places = places.join(F.broadcast(large), ["table", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        places = places.withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
        places = places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        return places.select("a", "size", "vector", "codes", "table", "own", block.alias("block"))

    def compare(rows: pa.Table) -> pa.Table:
        ids, sizes = rows.column("a").to_numpy(), rows.column("size").to_numpy()
        vectors, codes = (_matrix(rows.column(name).combine_chunks(), len(ids)) for name in ("vector", "codes"))
        own = rows.column("own").to_numpy()
        table, key = rows.column("table")[0].as_py(), rows.column("block")[0].as_py()
        found = []
        for i in range(0, len(ids), 512):
            a, b = np.nonzero(vectors[i : i + 512] @ vectors.T >= cosine)
            a += i
            apart = (own[a] != own[b]) if key["low"] != key["high"] else True
            keep = (a < b) & apart
            found.append((a[keep], b[keep]))
        a, b = (np.concatenate(side) for side in zip(*found))
        first = ~(codes[a, :table] == codes[b, :table]).any(axis=1)  # else an earlier table has counted the pair
        a, b = a[first], b[first]
        n = np.bincount(a, sizes[b], len(ids)) + np.bincount(b, sizes[a], len(ids))
        linked = np.flatnonzero(n)
        return pa.table({"a": ids[linked], "b": ids[_roots(a, b, len(ids))[linked]], "n": n[linked].astype(np.int64)})

    # Every table moves a copy of each vector. Tables are taken a few at a time, so that disk is needed for a few copies only.
    at_once = max(TABLES_AT_ONCE, COPIES_AT_ONCE // max(1, n))
    links = "a long, b long, n long"
    found = [stored(dealt(i, at_once).groupBy("block").applyInArrow(compare, links), "links") for i in range(0, tables, at_once)]
    return reduce(DataFrame.union, found)


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, miss: float = 1e-6) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of each row of ``vec_id, embedding``.

    Vectors are linked from ``cosine`` on, in double precision. ``component_id`` is
    the smallest id that links lead to. Vectors that are null, empty, zero or hold null or
    non-finite numbers are linked with nothing. Vectors of different lengths are never linked.
    Repeated rows count as vectors of their own; other columns are ignored.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    rows = vectors.select("vec_id", value.alias("embedding"), F.when(finite, F.array_max(F.transform(value, F.abs))).alias("largest"))
    # Divided by its largest number first, no vector is too long or too short to have its norm taken.
    usable = (F.col("largest") > 0) & (F.col("largest") < float("inf"))
    rows = rows.select("vec_id", F.when(usable, F.transform("embedding", lambda x: x / F.col("largest"))).alias("scaled"))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x)))
    rows = stored(rows.select("vec_id", F.transform("scaled", lambda x: x / F.col("norm")).alias("vector")), "vectors")
    classes = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("a"), F.count("*").alias("size"))
    classes = stored(classes.select("a", "size", "vector"), "classes")
    length = F.size("vector")
    lengths = [row.length for row in classes.select(length.alias("length")).distinct().collect()]
    links = [_linked(classes.filter(length == n), n, cosine, miss) for n in lengths]
    links = reduce(DataFrame.union, links, classes.sparkSession.createDataFrame([], "a long, b long, n long"))
    # Vectors find their class again by 128 bits in place of all their numbers.
    digest = F.xxhash64("vector").alias("digest"), F.xxhash64(F.lit(1), "vector").alias("digest_2")
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    groups = components(links).withColumnRenamed("node", "a")
    known = classes.join(counts, "a", "left").join(groups, "a", "left")
    known = known.select(*digest, (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("component", "a").alias("component"))
    found = rows.select("vec_id", *digest).join(known, ["digest", "digest_2"], "left")
    found = found.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
