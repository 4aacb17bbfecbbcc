"""Exact deduplication through content-defined chunk recipes.

Each text is cut into chunks at places that its own content decides and then
described by the ordered list of its chunks' identifiers, its recipe. Texts are
equal when their recipes are. After the one pass that reads the texts only
recipes move, about a hundredth of the data, however often documents are
compared. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import ascii_lower, keep_rows, keyed, persisted

#: A chunk ends at the first of these places after 1,024 characters, or after 8,192. The class holds
#: about a tenth of letters in running text, so that an inserted word moves the borders around it only.
CHUNK = r"(?s).{1024,8191}?[\s\p{P}](?=[aeiou])|.{1,8192}"


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text, in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """Keys, ``doc_id``, ``text_sha256`` and ``recipe`` of every row: the only step that reads texts.

    A recipe lists ``(id, digest)`` per chunk: a 64-bit hash and the SHA-256
    that later verifies that the hash stands for one content.
    """
    text = ascii_lower(F.coalesce(docs["text"], F.lit("")))
    read = keyed(docs, docs["doc_id"].alias("doc_id"), text.alias("text"))
    recipe = F.transform(chunks(F.col("text")), lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
    return read.select("id_key", "row_hash", "doc_id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe"))


def verified(recipes: DataFrame) -> DataFrame:
    """``recipes`` with ``chunk_ids``, ordered identifiers that differ whenever the chunks do.

    The distinct chunks are grouped by hash. A hash that two contents share is
    replaced by the contents' digests in every recipe that uses it, so that no
    collision can make two texts equal.
    """
    used = recipes.select(F.explode("recipe").alias("chunk")).select("chunk.id", "chunk.digest")
    clashes = used.groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low != high")
    affected = recipes.select("id_key", "row_hash", F.explode("recipe.id").alias("id")).join(clashes.select("id"), "id", "left_semi")
    marked = recipes.join(affected.select("id_key", "row_hash", F.lit(True).alias("clash")).distinct(), ["id_key", "row_hash"], "left")
    by_hash = F.transform("recipe", lambda c: F.hex(c["id"]))
    by_digest = F.transform("recipe", lambda c: F.hex(c["digest"]))
    return marked.withColumn("chunk_ids", F.when(F.col("clash"), by_digest).otherwise(by_hash)).drop("clash", "recipe")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of equal texts: ``keep_id``, ``group_size`` and whether it is ``kept``.

    Texts are equal when they are identical after lower-casing A to Z only. Of
    each group the row with the largest ``doc_id`` stays.

    A NULL text counts as empty, and empty texts are equal to each other. A row
    without an id stays only where no row of its group has one. Repeated rows
    count each towards ``group_size``; where they have the largest id, all are
    marked ``kept`` (``drop_duplicates`` leaves one). An empty table gives no
    rows. Other columns are ignored.
    """
    return _decisions(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _decisions(docs: DataFrame) -> DataFrame:
    described = persisted(recipes(docs), "recipes")
    listed = verified(described)
    # Grouped by the list itself; its short text stands in for it as the join key.
    listed = listed.withColumn("list", F.concat_ws(",", "chunk_ids")).drop("chunk_ids")
    groups = listed.groupBy("list").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return listed.join(groups, "list").withColumn("kept", kept)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all columns of ``docs``.

    Where several different rows share the largest id and the text, the one
    with the smallest row hash stays.
    """
    kept = _decisions(docs).where("kept")
    first = kept.groupBy("list").agg(F.min(F.struct("id_key", "row_hash")).alias("k")).select("k.*")
    return keep_rows(docs, first, once=True)
