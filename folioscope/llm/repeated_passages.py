"""Removing byte strings that an earlier document already holds.

Ranks of positions are compared at growing lengths. A position's first rank covers
``GRAM`` bytes; only positions that share it with another document are ranked by all
the bytes around them, by twice the bytes on either side, and at last by each full string.

Not every position takes part. Each string of ``length`` bytes is represented by
its smallest ranked position, which depends on the string alone, so equal strings
meet at equal positions. That leaves about one position in twenty to sort.
Ranks are 64-bit hashes, compared only within the same first rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tables import stored
from folioscope.llm.text_hash import Prefix, mix, text_slices

GRAM = 12
#: Text whose positions are sorted together, in bytes.
BUCKET_BYTES = 1 << 23
#: Positions that a task ranks before it deals them out.
TASK_POSITIONS = 400_000
_TYPES = {"gram": np.uint32, "around": np.uint64, "doc": np.int64, "start": np.uint32, "count": np.uint8, "before": np.uint16, "after": np.uint16}
_RANKED = "bucket int, " + ", ".join(f"{name} binary" for name in _TYPES)
_SPANS = "doc_id long, repeated boolean, spans binary"
_SPAN = np.dtype([("start", np.uint32), ("count", np.uint32)])


def _represented(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of strings with one representative: its rank, the run's start and count, and a hash of all its bytes."""
    at = np.arange(len(data) - length + 1)
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + length <= offsets[owner + 1]
    ends = np.arange(len(data) - GRAM + 1)
    prefix = Prefix(data)
    rank = prefix.hashes(ends, ends + GRAM)
    least = (rank >> np.uint64(32) << np.uint64(32)) | ends.astype(np.uint64)
    window, size = length - GRAM + 1, 1
    while size < window:
        step = min(size, window - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = inside.copy()
    fresh[1:] &= (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(fresh)
    count = np.add.reduceat(inside, start) if len(start) else start
    # A string reaches half its other bytes at least before or after its representative.
    at, more = chosen[start], (length - GRAM + 1) // 2
    low, high = offsets[owner[start]], offsets[owner[start] + 1]
    sides = []
    for begin in (at - more, at):
        within = (begin >= low) & (begin + more + GRAM <= high)
        side = prefix.hashes(np.where(within, begin, 0), np.where(within, begin + more + GRAM, 0))
        sides.append(np.where(within, side % np.uint64(65535) + np.uint64(1), 0))
    return {
        "before": sides[0],
        "after": sides[1],
        "rank": rank[at],
        "around": prefix.hashes(start, start + count - 1 + length),
        "owner": owner[start],
        "start": start - offsets[owner[start]],
        "count": count,
    }


def _by_bucket(parts: list[dict[str, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal ranked runs out by their rank. What an earlier document among them repeats is settled here."""
    if not parts:
        return
    found = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    order = np.lexsort((found["doc"], found["around"]))
    found = {name: values[order] for name, values in found.items()}
    head = np.ones(len(order), bool)
    head[1:] = found["around"][1:] != found["around"][:-1]
    first = found["doc"][np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    settled = found["doc"] > first
    found.setdefault("gram", found["rank"].astype(np.uint32))
    bucket = (mix(found["rank"]) % np.uint64(buckets)).astype(np.int64)
    bucket[settled] = found["doc"][settled] % buckets + buckets
    order = np.lexsort((found["start"], found["doc"], bucket))
    edges = np.searchsorted(bucket[order], np.arange(2 * buckets + 1))
    rows = []
    for b, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        if high > low:
            part = order[low:high]
            names = _TYPES if b < buckets else ("doc", "start", "count")
            rows.append([b % buckets, *[found[n][part].astype(t).tobytes() if n in names else None for n, t in _TYPES.items()]])
    columns = zip(*rows) if rows else [[]] * (1 + len(_TYPES))
    types = [pa.int32(), *[pa.binary()] * len(_TYPES)]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", *_TYPES])


def _spans(doc: np.ndarray, start: np.ndarray, count: np.ndarray, repeated: bool) -> pa.Table:
    """One row per document with its runs packed together."""
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    packed = np.empty(len(doc), _SPAN)
    packed["start"], packed["count"] = start[order], count[order]
    heads = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]])) if len(doc) else np.zeros(0, np.int64)
    offsets = (np.append(heads, len(doc)) * _SPAN.itemsize).astype(np.int32)
    spans = pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(packed.tobytes())])
    return pa.table({"doc_id": pa.array(doc[heads]), "repeated": pa.array(np.full(len(heads), repeated)), "spans": spans})


def _meets_another(group: np.ndarray, side: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document with another id has the same side (0: none) in the same group."""
    key = (group.astype(np.uint64) << np.uint64(16)) | side
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    several = np.minimum.reduceat(doc[order], heads) < np.maximum.reduceat(doc[order], heads)
    found = np.empty(len(key), bool)
    found[order] = np.repeat(several, np.diff(np.append(heads, len(key))))
    return found & (side > 0)


def _compare(rows: pa.Table) -> pa.Table:
    """Runs of one bucket that an earlier document repeats, and those that only the full strings can settle."""

    def column(table: pa.Table, name: str) -> np.ndarray:
        return np.frombuffer(b"".join(table.column(name).to_pylist()), _TYPES[name])

    settled = rows.filter(rows.column("gram").is_null())
    done = _spans(column(settled, "doc"), column(settled, "start"), column(settled, "count"), True)
    rows = rows.filter(rows.column("gram").is_valid())
    gram, around, doc = (column(rows, name) for name in ("gram", "around", "doc"))
    if not len(gram):
        return done
    order = np.lexsort((doc, around, gram))
    gram, around, doc = gram[order], around[order], doc[order]
    start, count = column(rows, "start")[order], column(rows, "count")[order]
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new_around = new_gram | np.concatenate([[True], around[1:] != around[:-1]])
    repeated = doc > doc[np.maximum.accumulate(np.where(new_around, np.arange(len(doc)), 0))]
    open_ = np.flatnonzero(~repeated)
    group, sides = np.cumsum(new_gram)[open_], [column(rows, name)[order][open_] for name in ("before", "after")]
    open_ = open_[_meets_another(group, sides[0], doc[open_]) | _meets_another(group, sides[1], doc[open_])]
    parts = [_spans(doc[m], start[m], count[m], kind) for m, kind in ((repeated, True), (open_, False))]
    return pa.concat_tables([done, *parts])


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed UTF-8 text, which halves what a join has to move."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [compress((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(pack, "doc_id long, text binary")


def _unpacked(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text.as_py()), np.uint8)


def repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, spans``: packed runs of string starts that a document with a smaller id also holds."""
    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def represent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for first, data, offsets in text_slices(batch.column(1)):
                if len(data) >= length:
                    found.append(_represented(data, offsets, length))
                    found[-1]["doc"] = ids[first + found[-1].pop("owner")]
                if sum(len(f["doc"]) for f in found) > TASK_POSITIONS:
                    yield from _by_bucket(found, buckets)
                    found = []
            yield from _by_bucket(found, buckets)

    def full_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text, spans in zip(*batch.columns):
                data, runs = _unpacked(text), np.frombuffer(b"".join(spans.as_py()), _SPAN)
                first, count = runs["start"].astype(np.int64), runs["count"].astype(np.int64)
                start = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                start = start[start + length <= len(data)]
                around, same = Prefix(data).hashes(start, start + length), np.zeros(len(start), np.uint16)
                found.append({"rank": around, "around": around, "doc": np.full(len(start), doc_id.as_py()), "start": start})
                found[-1] |= {"count": same + np.uint16(1), "gram": same, "before": same, "after": same}
                if sum(len(f["doc"]) for f in found) > TASK_POSITIONS:
                    yield from _by_bucket(found, buckets)
                    found = []
            yield from _by_bucket(found, buckets)

    ranked = stored(docs.mapInArrow(represent, _RANKED).groupBy("bucket").applyInArrow(_compare, _SPANS), "ranked")
    undecided = ranked.filter("NOT repeated").groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    texts = stored(_packed(docs).join(undecided, "doc_id").select("doc_id", "text", "spans"), "undecided")
    decided = stored(texts.mapInArrow(full_strings, _RANKED).groupBy("bucket").applyInArrow(_compare, _SPANS), "decided")
    return ranked.union(decided).filter("repeated").select("doc_id", "spans")


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each document.

    Every byte covered by a string of ``length`` bytes that also starts in a document
    with a smaller id goes. ``kept`` holds the UTF-8 bytes that stay; a cut may split a character.
    Strings are judged on the input and never cross documents. A null text is empty. Rows with a
    null id stay whole and count for nothing. Repeated rows give a row each; rows
    that share an id are taken to hold the same text.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = _unpacked(text)
                runs = np.frombuffer(b"".join(spans.as_py() or []), _SPAN)
                change = np.bincount(np.minimum(runs["start"], len(data)), minlength=len(data) + 1)
                change -= np.bincount(np.minimum(runs["start"] + runs["count"] + (length - 1), len(data)), minlength=len(data) + 1)
                gone = np.cumsum(change)[:-1] > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            arrays = [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = _packed(docs).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
