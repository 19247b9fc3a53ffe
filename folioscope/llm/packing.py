"""Packing documents into training sequences by vector best-fit.

Each sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths). Pieces are placed from the longest to the shortest,
each into the open sequence whose remaining capacities it leaves smallest by
weighted norm, among those where it fits in every capacity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tables import stored
from folioscope.llm.tokens import word_encoder

#: Pieces packed together. Each such group leaves at most a few sequences part-filled.
GROUP_PIECES = 200_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 2048) -> DataFrame:
    """Pieces of at most ``length`` ids: ``doc_id, piece, start, length, ids_crc32``.

    Only documents with more ids are cut. A null text counts as empty and gives the
    end id alone; repeated documents are all kept; other columns are ignored.
    """
    end = pack("<I", end_id)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, False)
        for batch in batches:
            rows = []
            for doc_id, tokens in zip(batch.column(0), encoder.encode_all(batch.column(1))):
                ids = memoryview(tokens + end)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names)

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(
    lengths: np.ndarray, tokens: int, documents: int, attention: int, weights: tuple[float, float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece.

    Open sequences are kept by free tokens. Of those with equally many, the one with
    the most attention left stands for them: if a piece doesn't fit there, it fits in none.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_free: list[list[tuple[int, int, int]]] = [[] for _ in range(tokens + 1)]
    free = np.arange(tokens + 1, dtype=float)
    left_documents, left_attention = np.zeros(tokens + 1), np.full(tokens + 1, -1.0)
    scale = np.sqrt(weights) / np.array([tokens, documents, attention])

    def top(i: int) -> None:
        left_attention[i], left_documents[i] = (-open_by_free[i][0][0], -open_by_free[i][0][1]) if open_by_free[i] else (-1, 0)

    made = 0
    for piece in np.argsort(-lengths, kind="stable"):
        n = int(lengths[piece])
        after = left_attention[n:] - n * n
        norm = ((free[n:] - n) * scale[0]) ** 2 + ((left_documents[n:] - 1) * scale[1]) ** 2 + (after * scale[2]) ** 2
        norm[after < 0] = np.inf
        best = int(np.argmin(norm))
        if norm[best] < np.inf:
            room = n + best
            cost, count, chosen = heappop(open_by_free[room])
            top(room)
        else:
            room, cost, count, chosen = tokens, -attention, -documents, made
            made += 1
        sequence[piece], offset[piece] = chosen, tokens - room
        if room > n and count < -1 and cost + n * n < 0:
            heappush(open_by_free[room - n], (cost + n * n, count + 1, chosen))
            top(room - n)
    return sequence, offset


def pack_pieces(
    pieces: DataFrame,
    tokens: int = 2048,
    documents: int | None = None,
    attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` up to ``tokens``.

    Without limits on documents and attention cost, neither ever closes a sequence
    before its tokens do. A longer piece than ``tokens``, or one whose own cost is over the limit,
    can't be placed and raises. Pieces are dealt by hash into groups of about
    ``GROUP_PIECES``, so that the work spreads however many there are.
    """
    documents, attention = documents or tokens, attention or tokens * tokens
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        longest = int(rows["length"].max())
        if longest > tokens or longest**2 > attention:
            raise ValueError(f"a piece of {longest} tokens is over the capacity of a sequence")
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_fit(rows["length"].to_numpy(), tokens, documents, attention, weights)
        return rows.drop(columns="group").assign(sequence_id=sequence * groups + key[0], offset=offset)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return dealt.groupBy("group").applyInPandas(pack_group, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Every document's pieces with their places in sequences of ``length`` tokens."""
    return pack_pieces(stored(token_pieces(docs, tokenizer, length=length), "pieces"), length)
