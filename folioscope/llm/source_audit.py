"""How far the word use of sources of one language lies apart.

A source gives each of the language's terms a share of its words, in exact parts per
billion, and two sources are compared by the squared difference of the shares over all terms. A
share depends on the term's count alone, so terms are not compared one by one: a bitmap for
each count of a source marks the terms that it holds so often, and the bits common to two
bitmaps tell how many terms have that pair of counts. Terms are numbered by frequency, which
leaves most words of 64 terms with a few different counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.tables import stored

#: Text that a task counts before it passes the counts on, in bytes.
COUNTED_BYTES = 1 << 25
#: Terms of a block and sources of a tile, which a task compares at once.
BLOCK_TERMS, TILE_SOURCES = 1 << 14, 64
BILLION = 1_000_000_000
#: ASCII letters in lower case and bytes of other characters make up terms; the rest separates them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, n long, docs long"


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term, and a row without a term for each source."""

    def passed_on(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, documents) in found.items():
            terms = [None, *(term.decode("utf-8") for term in counts)]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *counts.values()], [0, *map(documents.get, counts)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)], ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(_TERM_BYTES).split()
                counts, documents = found.setdefault((lang, source), (Counter(), Counter()))
                counts.update(terms)
                documents.update(set(terms))
                size += len(text)
                if size > COUNTED_BYTES:
                    yield from passed_on(found)
                    found, size = {}, 0
        yield from passed_on(found)

    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counted = texts.mapInArrow(count, _COUNTS).groupBy("lang", "source", "term")
    return counted.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, words: Column) -> Column:
    """Parts per billion of a term that occurs ``count`` times, one more than none of ``words`` words."""
    return (F.lit(1) + F.call_function("div", (count.cast("decimal(18,0)") + 1) * BILLION, words.cast("decimal(19,0)"))).cast("long")


def difference(p: np.ndarray | Column, q: np.ndarray | Column) -> np.ndarray | Column:
    """Squared difference of two shares by the second one, in whole numbers."""
    square = (p - q) * (p - q)
    return F.call_function("div", square, q) if isinstance(square, Column) else square // q


def _compare(rows: pa.Table) -> pa.Table:
    """Differences between the sources of two tiles over one block of terms."""
    tile, none = rows.column("tile").to_numpy(), rows.column("none").to_numpy()
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    n = len(tile)
    total = np.zeros((n, n), np.int64)
    levels = rows.column("levels").combine_chunks()
    owner = np.repeat(np.arange(n), levels.value_lengths().fill_null(0).to_numpy())
    word, p, bits = (levels.flatten().field(name).to_numpy().astype(kind) for name, kind in (("word", int), ("share", int), ("terms", np.uint64)))
    order = np.argsort(word, kind="stable")
    owner, word, p, bits = owner[order], word[order], p[order], bits[order]
    for step in rows.column("words")[0].as_py() or []:
        here = slice(*np.searchsorted(word, [step["word"], step["word"] + 1]))
        held = np.zeros(n, np.uint64)
        np.bitwise_or.at(held, owner[here], bits[here])
        missing = np.uint64(step["terms"] % 2**64) & ~held
        source = np.concatenate([owner[here], np.arange(n)])
        shares, terms = np.concatenate([p[here], none]), np.concatenate([bits[here], missing])
        left, right = (np.flatnonzero((tile[source] == side) & (terms > 0)) for side in (low, high))
        common = np.bitwise_count(terms[left][:, None] & terms[right])
        a, b = np.nonzero(common)
        common, a, b = common[a, b].astype(np.int64), left[a], right[b]
        np.add.at(total, (source[a], source[b]), common * difference(shares[a], shares[b]))
        if low != high:
            np.add.at(total, (source[b], source[a]), common * difference(shares[b], shares[a]))
    a, b = np.nonzero(((tile[:, None] != tile) | (low == high)) & ~np.eye(n, dtype=bool))
    names = rows.column("source").combine_chunks()
    lang = pa.array([rows.column("lang")[0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": total[a, b]})


def _source_pairs(groups: DataFrame, kept: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, item, value`` of each source and each other source of its language."""
    place = [F.expr(f"id div {BLOCK_TERMS}").alias("block"), F.expr(f"cast(id % {BLOCK_TERMS} div 64 AS int)").alias("word")]
    bitmap = F.bit_or(F.expr("shiftleft(1L, cast(id % 64 AS int))")).alias("terms")
    words = terms.groupBy("lang", *place).agg(bitmap)
    blocks = words.groupBy("lang", "block").agg(F.collect_list(F.struct("word", "terms")).alias("words"))
    levels = kept.groupBy("lang", "source", *place, "share").agg(bitmap)
    levels = levels.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("word", "share", "terms")).alias("levels"))
    tiles = F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("tiles")
    rows = groups.join(groups.groupBy("lang").agg(tiles), "lang").join(blocks, "lang", "left").join(levels, ["lang", "source", "block"], "left")
    rows = rows.withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.select("lang", "source", "block", "none", "words", "levels", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    found = rows.groupBy("lang", "block", "low", "high").applyInArrow(_compare, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart, greatest first.

    Part ``pair`` has every other source of the language with its distance over all terms
    that ``least_docs`` documents of the language hold; part ``term`` has the ``top_terms`` terms that the source
    uses more than its language does. Terms are runs of letters and of characters beyond ASCII; only A to Z are
    lower-cased. Nulls count as empty. Every row is a document, repeated ones too. A source without
    terms takes part with a count of none; where no term is kept, distances are 0.
    """
    counts = stored(term_counts(docs), "counts")
    terms = counts.filter("term IS NOT NULL").groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"))
    terms = terms.filter(F.col("docs") >= least_docs).repartitionByRange("lang", F.desc("total"), "term").sortWithinPartitions("lang", F.desc("total"), "term")
    terms = stored(terms.select("lang", "term", "total", F.monotonically_increasing_id().alias("id")), "terms")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_words"))
    kept = counts.join(terms, ["lang", "term"])
    words = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = counts.select("lang", "source").distinct().join(sizes, "lang", "left").join(words, ["lang", "source"], "left").fillna(0)
    size = F.greatest(F.col("words") + F.col("terms"), F.lit(1))
    groups = stored(groups.select("*", size.alias("size"), share(F.lit(0), size).alias("none")), "groups")
    kept = stored(kept.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("size"))), "kept")

    usual = share(F.col("total"), F.col("lang_words") + F.col("terms"))
    own = kept.withColumn("usual", usual).filter("share > usual")
    own = own.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("share"), F.col("usual")).alias("value"))
    pairs = _source_pairs(groups.select("lang", "source", "none"), kept, terms).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(own.select("*", rank).filter(F.col("rank") <= top_terms))
