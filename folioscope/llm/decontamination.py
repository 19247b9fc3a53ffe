"""Benchmark items inside training documents, by MinHash containment search.

An item counts as contained when a document holds at least a given share of its
distinct word shingles. Items fall into size classes. Of each item only the few
shingles with the smallest hashes are searched for: as many as make sure that a
small item can't be missed, and that a large one is missed less than once in a
million. The documents that hold any of them are checked on the full item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.text_hash import SHINGLED_BYTES, shingle_hashes, shingle_sets, text_slices

#: Benchmark items held by each task at once; a larger benchmark takes several passes over the documents.
BLOCK_ITEMS = 20_000
#: Text of such items, about; hashing them takes some ten times as much memory.
BLOCK_BYTES = 32 << 20
_MATCHES = "doc_id long, item_id long, n_shared int, n_item int"


def sketch_size(shingles: int, share: float, miss: float = 1e-6) -> int:
    """How many of an item's shingles to search for.

    A match lacks at most ``shingles - ceil(share * shingles)`` of them, so one more
    can't all be lacking. Large items need only as many as keep the chance below ``miss``.
    """
    lacking = shingles - math.ceil(share * shingles - 1e-9)
    return min(lacking + 1, math.ceil(math.log(miss) / math.log(1 - share)) if share < 1 else 1)


def contained_items(docs: DataFrame, items: DataFrame, share: float = 0.8, width: int = 5) -> DataFrame:
    """Pairs ``doc_id, item_id`` with the item's ``n_shared`` and ``n_item`` distinct shingles.

    Words are split at white space and compared without regard to the case of A-Z.
    A text of fewer than ``width`` words is one shingle, which only an equally short
    text shares. Texts without words, null ones too, match nothing. Repeated rows give a pair each.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text")
    found = []
    size = items.agg(F.count("*").alias("items"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    blocks = math.ceil(max(size["items"] / BLOCK_ITEMS, size["bytes"] / BLOCK_BYTES))
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sets = [s for s in shingle_sets(pa.array([row.text for row in own], pa.string()), width)]
        ids = [row.item_id for row in own]
        sketches = [s[: sketch_size(len(s), share)] if len(s) else s for s in sets]
        if not sum(map(len, sketches)):
            continue
        keys = np.concatenate(sketches)
        owners = np.repeat(np.arange(len(ids)), [len(s) for s in sketches])
        order = np.argsort(keys, kind="stable")
        found.append(_search(docs, ids, sets, keys[order], owners[order], share, width))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], _MATCHES)


def _search(docs: DataFrame, ids: list, sets: list[np.ndarray], keys: np.ndarray, owners: np.ndarray, share: float, width: int) -> DataFrame:
    few = np.zeros(1 << 20, bool)
    few[keys >> np.uint64(44)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first, data, offsets in text_slices(batch.column(1), SHINGLED_BYTES):
                row, value = shingle_hashes(data, offsets, width)
                hit = np.flatnonzero(few[value >> np.uint64(44)])
                low, high = np.searchsorted(keys, value[hit]), np.searchsorted(keys, value[hit], "right")
                hit, low, high = hit[high > low], low[high > low], high[high > low]
                pairs = {(int(row[h]), int(o)) for h, a, b in zip(hit, low, high) for o in owners[a:b]}
                for at, owner in sorted(pairs):
                    own = value[np.searchsorted(row, at) : np.searchsorted(row, at, "right")]
                    shared = int(np.isin(sets[owner], own).sum())
                    if shared >= share * len(sets[owner]) - 1e-9:
                        rows.append((batch.column(0)[first + at].as_py(), ids[owner], shared, len(sets[owner])))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "n_shared", "n_item"])

    return docs.select("doc_id", "text").mapInArrow(search, _MATCHES)
