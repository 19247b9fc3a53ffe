"""Named jobs of ``(spark, tables_dir)``: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    pieces,
    repeated_passages,
    secrets,
    sharding,
    similar_vectors,
    source_audit,
    token_files,
    warc,
)
from folioscope.llm.tokens import tokenizer_path
from folioscope.sources.tables import fresh_folder, read_table


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and digest what is read back."""
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return token_files.read_token_files(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link embeddings with a cosine of 0.9 or more."""
    return similar_vectors.similar_vectors(read_table(spark, tables_dir, "embeddings"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and digest the secrets in each document."""
    base = ("assign", "access", "hex")
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")

    def of_kind(kind):
        return F.filter("spans", lambda s: s.kind == kind)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that earlier documents hold, and digest what stays."""
    found = repeated_passages.without_repeats(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as eight shards of equal row counts along a Hilbert curve and digest what is read back."""
    text, docs = F.coalesce("text", F.lit("")), read_table(spark, tables_dir, "documents")
    names = sharding.added_names(docs.columns)
    return sharding.write_shards(docs, fresh_folder(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col(names["shard"]).alias("shard"),
        F.col(names["slot"]).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col(names["cell"]).alias("cell"),
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents that share 85 % of their word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC records and read the archives back."""
    path = fresh_folder(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), path)
    return warc.read_warc(spark, path)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark items inside documents."""
    return decontamination.contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    return language.identify(docs, language.fit(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents as pieces, turn the ids back into text and digest both."""
    path = tokenizer_path("piece_bpe_32k.model")
    found = pieces.decode_documents(pieces.encode_documents(read_table(spark, tables_dir, "documents"), path), path)
    digests = [F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")]
    return found.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), *digests)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the word use of all sources of each language."""
    return source_audit.source_divergence(read_table(spark, tables_dir, "documents"))
