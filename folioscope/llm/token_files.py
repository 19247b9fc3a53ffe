"""Token-id files: each document compressed on its own with one shared dictionary.

A folder holds three Parquet tables, so that any store Spark writes to will do:

* ``blocks``: a run of documents in id order. ``data`` joins their zstandard frames
  and ``offsets`` says where each begins, so one short document is read without
  unpacking its neighbours. ``dictionary_sha256`` names the dictionary in use.
* ``dictionary``: the dictionary, trained on serialised id arrays.
* ``parts``: the number of ids before each part (the blocks of one write task).

A null text counts as empty and an empty text still has its end id. Repeated ids
are kept as documents of their own, null ids come first, columns other than the
id and the text are ignored, and an empty table gives an empty folder that reads
back as no documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.llm.tables import drawn
from folioscope.llm.tokens import word_encoder

BLOCK_BYTES = 1 << 20
_BLOCKS = (
    "part int, part_tokens long, dictionary_sha256 string, first_id long, last_id long, "
    "doc_ids array<long>, n_tokens array<long>, offsets array<long>, data binary"
)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes; too few samples serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if len(dictionary) >= 8 else {}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = 2,
    dictionary_bytes: int = 1 << 16,
    dictionary_docs: int = 1000,
) -> None:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    The dictionary is trained on about ``dictionary_docs`` documents drawn by hash; a
    worse one would only cost space.
    """
    end = pack("<I", end_id)
    docs = docs.select("doc_id", "text")
    encoder = word_encoder(tokenizer, True)
    samples = [encoder.encode(row.text) + end for row in drawn(docs, dictionary_docs).toLocalIterator()]
    dictionary = train_dictionary(samples, dictionary_bytes)
    name = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, True)
        frame = zstandard.ZstdCompressor(level=3, **_codec(dictionary)).compress
        part, before = TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            known = [i for i in ids if i is not None]
            row = (part, before, name, min(known, default=None), max(known, default=None), ids, counts, offsets, b"".join(frames))
            types = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary())
            names = [column.split()[0] for column in _BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for doc_id, tokens in zip(batch.column(0), encoder.encode_all(batch.column(1))):
                tokens += end
                ids.append(doc_id.as_py())
                counts.append(len(tokens) // 4)
                frames.append(frame(tokens))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    spark = docs.sparkSession
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, _BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(name, bytearray(dictionary))], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")
    totals = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("tokens")
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per write task
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))
    starts.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (ids before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. With ``doc_ids``, only the
    blocks that may hold them are read and only their frames are unpacked.
    """
    dictionaries = {row.sha256: bytes(row.dictionary) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.filter(F.exists(F.array(*map(F.lit, doc_ids)), lambda i: i.between(F.col("first_id"), F.col("last_id"))))
        blocks = blocks.filter((F.col("last_id") >= min(doc_ids)) & (F.col("first_id") <= max(doc_ids)))
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(len(batch)):
                row = {name: batch.column(name)[block] for name in batch.schema.names}
                codec = zstandard.ZstdDecompressor(**_codec(dictionaries[row["dictionary_sha256"].as_py()]))
                data, offsets = memoryview(row["data"].as_buffer()), row["offsets"].as_py()
                starts = np.cumsum([row["part_start"].as_py() + row["part_tokens"].as_py(), *row["n_tokens"].as_py()])
                ids = row["doc_ids"].as_py()
                chosen = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
                for some in (chosen[i : i + 500] for i in range(0, len(chosen), 500)):
                    unpacked = [codec.decompress(data[offsets[i] : offsets[i + 1]]) for i in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[i] for i in some], pa.int64()), pa.array(starts[some]), pa.array(unpacked, pa.binary())],
                        ["doc_id", "start", "ids"],
                    )

    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # one row per write task
    return blocks.join(parts, "part").mapInArrow(documents, "doc_id long, start long, ids binary")
