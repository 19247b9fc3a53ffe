"""Near-duplicate documents: MinHash banding with sequential Bayesian verification.

Documents are sets of word shingles. Documents whose signatures agree on a band
are candidates. Their signatures are compared batch by batch, and a pair is dropped
as soon as it is too unlikely to be similar enough. The survivors are confirmed on
the full sets.

Each band's bucket first offers links from its smallest document to the others, so
that a large group of copies costs as many pairs as it has members. Only documents
of a bucket that are then still apart are compared with each other, and of them only
those that share one of their rarest shingles early enough to be similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.graph import components
from folioscope.llm.tables import stored
from folioscope.llm.text_hash import mix, shingle_sets

BATCH = 24
#: Hashes of a signature, unless even bands of one row need more.
MOST_HASHES = 192


def band_plan(similarity: float, miss: float) -> tuple[int, int]:
    """Bands and rows a band, so that a pair at the threshold shares no band with chance ``miss`` at most.

    More rows give fewer false candidates but need more bands; the most that ``MOST_HASHES`` allow are taken.
    """
    if similarity >= 1:
        return 1, BATCH
    plans = [(math.ceil(math.log(miss) / math.log1p(-(similarity**rows))), rows) for rows in range(1, 13)]
    return max((plan for plan in plans if plan[0] * plan[1] <= MOST_HASHES), key=lambda plan: plan[1], default=plans[0])


@lru_cache(maxsize=4)
def _hash_functions(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    factors, shifts = np.random.default_rng(11).integers(1, 2**31, (2, hashes), dtype=np.uint32)
    return factors * np.uint32(2) + np.uint32(1), shifts


def signature(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of each hash function over a set of shingle hashes."""
    factors, shifts = _hash_functions(hashes)
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, (low[i : i + 512, None] * factors + shifts).min(axis=0), out=least)
    return least


def signatures(docs: DataFrame, n_bands: int, rows: int, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, set_id, bands, sketch`` of each document. Equal sets have equal ``set_id``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, bands, sketches = [], [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                found = signature(shingles, n_bands * rows)
                keys = np.arange(1, n_bands + 1, dtype=np.uint64)
                for row in found.reshape(n_bands, rows).T:
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                bands.append(keys.view(np.int64))
                sketches.append((found >> np.uint32(8)).astype(np.uint8).tobytes())
            flat = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
            lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, n_bands, dtype=np.int32), flat)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists, pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "bands", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, bands array<long>, sketch binary")


def fewest_matches(similarity: float, miss: float, hashes: int) -> list[tuple[int, int]]:
    """After each batch, the hashes compared and the fewest matches with which a pair stays.

    With an even prior, the similarity reaches the threshold with the probability
    that one more trial than hashes, each a match at the threshold, gives at most the matches seen.
    """
    bounds = []
    for compared in range(BATCH, hashes + 1, BATCH):
        chance, matches = 0.0, -1
        while chance < miss:
            matches += 1
            chance += math.comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        bounds.append((compared, matches))
    return bounds


def _confirmed(pairs: DataFrame, members: DataFrame, percent: int, miss: float, width: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    bounds = fewest_matches(percent / 100, miss, math.prod(band_plan(percent / 100, miss)))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(batch), -1) for i in (2, 3))
            left, matches, done = np.arange(len(batch)), np.zeros(len(batch), np.int64), 0
            for compared, fewest in bounds:
                matches = matches + (a[left, done:compared] == b[left, done:compared]).sum(axis=1)
                left, matches, done = left[matches >= fewest], matches[matches >= fewest], compared
            yield batch.select(["a", "b"]).take(pa.array(left))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width))
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets]
            yield batch.select(["a", "b"]).filter(pa.array([100 * both >= percent * (all_ - both) for both, all_ in shared], pa.bool_()))

    def side(name: str, value: str) -> DataFrame:
        return members.select(F.col("doc_id").alias(name), F.col(value).alias(f"{value}_{name}"), F.col("n_shingles").alias(f"n_{name}"))

    sized = pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b")
    sized = sized.filter(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    found = sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(likely, "a long, b long")
    texts = stored(found, "likely").join(side("a", "text"), "a").join(side("b", "text"), "b")
    return stored(texts.select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long"), "similar")


def _sharing_rare(members: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may be similar, by the rarest shingles of each.

    With each set in order of rarity, two similar sets share a shingle so early that
    enough of both is still to come. That holds for every similar pair, and for few others even
    within a large group of loose copies.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles in enumerate(shingle_sets(batch.column(3), width)):
                same = [pa.repeat(batch.column(c)[i], len(shingles)) for c in range(3)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(shingles.view(np.int64))], ["doc_id", "component", "n", "shingle"])

    rows = members.select("doc_id", "component", "n_shingles", "text").mapInArrow(listed, "doc_id long, component long, n long, shingle long")
    rows = stored(rows, "shingles")
    rows = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("held_by")), "shingle")
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("held_by", "shingle"))
    rows = rows.withColumn("left", F.col("n") - rank)
    early = stored(rows.filter(f"100 * (left + 1) >= {percent} * n AND held_by > 1").drop("held_by"), "early")
    a, b = early.alias("a"), early.alias("b")
    enough = f"{100 + percent} * (1 + least(a.left, b.left)) >= {percent} * (a.n + b.n)"
    pairs = a.join(b, F.expr(f"a.shingle = b.shingle AND a.doc_id < b.doc_id AND a.component != b.component AND {enough}"))
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, miss: float = 1e-6, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each document.

    Documents are linked if their shingle sets share ``percent`` of their union.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document.
    Texts without words, null ones too, are linked with nothing. A text with fewer
    than ``width`` words is one shingle. Rows that share an id are taken for copies
    of one document if their texts match, and are joined by their id if not.
    """
    signed = stored(signatures(docs, *band_plan(percent / 100, miss), width), "signatures")
    sets = signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")
    )
    sets = stored(sets, "sets")
    keys = sets.select("first", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("first").alias("a"), F.max("first").alias("last")).filter("a < last")
    buckets = stored(keys.join(shared.drop("last"), "key").select("key", "a", F.col("first").alias("b")), "buckets")
    ids = buckets.select(F.col("b").alias("doc_id")).distinct()
    sketches = signed.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = stored(texts.join(sketches, "doc_id"), "members")

    stars = buckets.select("a", "b").filter("a < b").distinct()
    links = _confirmed(stars, members, percent, miss, width)
    groups = stored(components(links), "groups")
    apart = buckets.join(groups.withColumnRenamed("node", "b"), "b", "left")
    apart = apart.select("key", "a", "b", F.coalesce("component", "b").alias("component"))
    split = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    apart = apart.join(split, "key", "left_semi").select(F.col("b").alias("doc_id"), "component").distinct()
    rest = _sharing_rare(members.join(apart, "doc_id"), percent, width)
    links = links.union(_confirmed(rest, members, percent, miss, width))

    groups = components(links).withColumnRenamed("node", "first")
    sets = sets.select("set_id", "first").join(groups, "first", "left")
    sets = sets.select("set_id", F.coalesce("component", "first").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_id").join(sets, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    found = found.select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
