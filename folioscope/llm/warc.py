"""WARC archives of web pages, written and read by Spark in parallel.

Reading splits each archive at every place that looks like a record start. Such a
place may lie inside a page that quotes an archive, so each candidate names the
offset where its record ends, and only candidates that a chain of such offsets
reaches from the start of the file count as records.

A null page is an empty one. An empty table gives an archive without records.
Repeated pages keep a record each. Columns other than ``page_id``, ``url`` and
``html`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.llm.tables import stored

MAGIC = "WARC/1.0\r\n"
_GAP = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _GAP


def write_warc(pages: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Write a record per page.

    Of pages with equal payloads of ``least_bytes`` or more, the smallest
    ``page_id`` is stored as a response and the others as revisits of it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    known = pages.filter(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    first = known.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = known.join(first, "digest").filter("page_id > first").select("page_id", "digest", "first").distinct()
    revisits = stored(revisits, "revisits")  # of known size, so that Spark can send it to the pages instead of moving them

    again = F.col("first").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(again, "").otherwise(F.col("html")))
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(again, F.concat(F.lit(f"WARC-Profile: {_PROFILE}\r\nWARC-Refers-To: <urn:page:"), "first", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    # The writer ends each value with a line feed, the last byte of the gap after a record.
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *fields), F.lit(_GAP), block, F.lit(_GAP[:-1]))
    pages.join(revisits, ["page_id", "digest"], "left").select(record.alias("value")).write.text(path)


def _record(text: Column) -> dict[str, Column]:
    """Fields of the record whose text after the magic is ``text``."""
    head = F.substring_index(text, _GAP, 1)
    block = F.substr(text, F.length(head) + len(_GAP) + 1)
    payload = F.substr(block, F.length(F.substring_index(block, _GAP, 1)) + len(_GAP) + 1)
    payload = F.left(payload, F.length(payload) - len(_GAP))

    def field(name: str, value: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?i)(?:^|\n){name}:\s*{value}", 1), F.lit(""))

    return {
        "head_bytes": F.octet_length(head),
        "content_bytes": field("Content-Length", r"(\d+)").try_cast("long"),
        "record_type": field("WARC-Type", r"(\w+)"),
        "page_id": field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long"),
        "refers_to": field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long"),
        "stated_digest": field("WARC-Payload-Digest", r"sha256:(\w+)"),
        "payload_bytes": F.octet_length(payload).cast("long"),
        "payload_digest": F.sha2(payload, 256),
    }


def _candidates(spark: SparkSession, paths: str | list[str], keep_text: bool = False) -> DataFrame:
    """Every stretch between two magics, with its place in the file and the offset where its record ends."""
    lines = spark.read.option("lineSep", MAGIC).text(paths)
    found = lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
        F.octet_length("value").alias("bytes"),
        *[column.alias(name) for name, column in _record(F.col("value")).items()],
        *([F.col("value").alias("text")] if keep_text else []),
    )
    before = Window.partitionBy("file").orderBy("place")
    end = F.sum(F.col("bytes") + len(MAGIC)).over(before) - len(MAGIC)
    found = found.withColumn("end", end).withColumn("offset", F.col("end") - F.col("bytes") - len(MAGIC))
    ends = F.col("offset") + len(MAGIC) + F.col("head_bytes") + F.col("content_bytes") + 2 * len(_GAP)
    return found.filter("offset >= 0").withColumn("successor", ends)


def reachable(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that the chain from offset 0 of their file reaches.

    Candidates that end where the next one starts form runs. Pointer jumping works
    on the few ends of runs: each leads to the end of the run that it jumps into.
    """
    file = Window.partitionBy("file").orderBy("offset")
    breaks = (F.coalesce("successor", F.lit(-1)) != F.col("end")).cast("long")
    earlier = F.coalesce(F.sum(breaks).over(file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = candidates.withColumn("run", earlier)
    jumps = runs.filter(breaks == 1).select("file", F.col("run").alias("from"), F.col("successor").alias("offset"))
    jumps = stored(jumps.join(runs, ["file", "offset"]).select("file", "from", F.col("run").alias("to"), "offset"), "jumps")
    entered = runs.filter("offset = 0").select("file", "run", "offset")
    hops = jumps.select("file", "from", "to", "offset")
    while hops.limit(1).count():
        ahead = entered.select("file", F.col("run").alias("from")).join(hops, ["file", "from"])
        ahead = ahead.select("file", F.col("to").alias("run"), "offset")
        entered = stored(entered.union(ahead).distinct(), "entered")
        after = hops.select("file", F.col("from").alias("to"), F.col("to").alias("next"), F.col("offset").alias("landing"))
        hops = stored(hops.join(after, ["file", "to"]).select("file", "from", F.col("next").alias("to"), F.col("landing").alias("offset")), "hops")
    entered = entered.withColumnRenamed("offset", "entry")
    return runs.join(entered, ["file", "run"]).filter("offset >= entry").drop("run", "entry")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are those of the full payload; a revisit takes its size from the
    response that it refers to.
    """
    candidates = stored(_candidates(spark, path), "candidates")
    records = stored(reachable(candidates), "records")
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "stated_digest"]
    whole = records.filter("successor = end").select(names)
    torn = records.filter("successor > end").select("file", F.col("offset").alias("first"), F.col("successor").alias("past"))
    files = [row.file for row in torn.select("file").distinct().toLocalIterator()]
    if files:  # pages that quote the magic: join their stretches again
        parts = _candidates(spark, files, keep_text=True).select("file", F.col("offset").alias("at"), "text")
        within = parts.join(torn, "file").filter("at >= first AND at < past")
        text = F.concat_ws(MAGIC, F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda part: part.text))
        joined = within.groupBy("file", "first").agg(text.alias("text"))
        fields = _record(F.col("text"))
        whole = whole.union(joined.select(*[fields[name].alias(name) for name in names]))
    sizes = whole.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("stated_digest"))
    sizes = sizes.agg(F.max("payload_bytes").alias("full_bytes"))
    again = F.col("record_type") == "revisit"
    return whole.join(sizes, ["refers_to", "stated_digest"], "left").select(
        "page_id",
        F.when(again, F.col("full_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(again, F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
