"""Queries over the text tables: each takes (spark, folder with the tables) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bfd_pack, chunk_dedup, concat_pack, credentials, decontaminate, language, quality, simhash, vector_dedup, warc
from starmart.llm.block_labeller import extract_main_text
from starmart.llm.common import table


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to one edit in fifteen characters."""
    return decontaminate.find_leaks(table(spark, base, "documents"), table(spark, base, "benchmark"))


def packed_id_matrices(spark: SparkSession, base: str) -> DataFrame:
    """All documents as rows of a padded id matrix, with segment borders and positions."""
    return bfd_pack.pack(table(spark, base, "documents"))


def warc_records(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to seekable archives, as they read back from there."""
    pages = table(spark, base, "pages")
    kind = pages.schema["page_id"].dataType
    back = warc.archive_round_trip(pages)
    return back.select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_main_text(table(spark, base, "pages"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the plain findings, and all spans."""
    found = credentials.find_secrets(table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(credentials.joined(F.col("base")), 256).alias("base_sha256"),
        credentials.joined(F.concat("base", "weak")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their SimHash and their group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is unfit for training, from its text, host and section."""
    docs = table(spark, base, "documents")
    classifier = quality.learn(docs, table(spark, base, "labels"))
    return quality.score(docs, classifier).drop("id_key", "row_hash")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is marked as held out."""
    docs = table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    marked = docs.select("doc_id", "text", "lang", held_out)
    filters = language.learn(marked.where("NOT held_out").select("text", "lang"))
    return language.predict(marked.drop("lang"), filters, "doc_id", "held_out")


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their group of equal texts and the one that stays."""
    return chunk_dedup.duplicate_groups(table(spark, base, "documents"))


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where each part of every document lies in the packed token sequences."""
    return concat_pack.pack(table(spark, base, "documents")).drop("ids")


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """All vectors with the number of near-duplicates under their label, and their group."""
    return vector_dedup.near_duplicates(table(spark, base, "embeddings"))
