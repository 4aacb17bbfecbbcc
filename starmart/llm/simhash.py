"""SimHash near-duplicates through one-wildcard segment signatures.

Two 64-bit fingerprints that differ in at most two bits differ in at most one
bit in one of their 32-bit halves. So each half is indexed as it is and with
every single bit left out, an equality join finds the pairs that share such a
signature, and the full distance verifies them.

Equal fingerprints are one node from the start, however many documents share
them. A signature shared by very many different fingerprints gives no pairs:
its members are linked through their one-bit neighbours instead, which finds
the same links with 65 rows per fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import keep_rows, keyed, persisted
from starmart.llm.components import connected

#: Words in a shingle and the seed of its hash.
SHINGLE_WORDS = 3
SEED = 42

#: Texts are hashed in stretches of about this many bytes, which end at white space.
STRETCH_BYTES = 1 << 17
SPACE = re.compile(rb"[ \t-\r]")

#: Fingerprints that share a signature are paired up to this many; larger groups go through their neighbours.
PAIRED_GROUP = 32

#: Half 0 is the upper 32 bits, half 1 the lower.
_HALF = "(shiftrightunsigned(fingerprint, 32 * (1 - half)) & 4294967295)"

#: Of the signatures that a pair shares, the whole half or the one that leaves out the bit in which it differs.
_SLOT = "CAST(shiftright(signature, 32) AS INT)"
_TELLS_APART = f"{_SLOT} % 33 = 0 OR (shiftright(a ^ b, 32 * (1 - {_SLOT} DIV 33) + {_SLOT} % 33 - 1) & 1) = 1"


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer; 0 without words.

    Words are runs of characters other than ASCII white space, after
    lower-casing A to Z. A text with fewer words than a shingle is one shingle.
    """
    set_in, total = np.zeros(64, np.int64), 0
    for hashes in _shingle_hashes((text or "").encode("utf-8", "replace").lower(), shingle_words):  # lower() treats ASCII only
        set_in += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * set_in > total).tobytes(), "big") if total else 0


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """The hashes of all word shingles, stretch by stretch, so that a very long text takes little memory."""
    import xxhash

    words, at, found = [], 0, False
    while at < len(text):
        border = SPACE.search(text, at + STRETCH_BYTES)
        end = border.start() if border else len(text)
        words, at = words + text[at:end].split(), end
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)], strict=False))
            yield np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=np.uint64)
            # The words that also begin shingles of the next stretch.
            words, found = words[len(words) - shingle_words + 1 :], True
    if words and not found:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], dtype=np.uint64)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keys, ``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row of ``docs``."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    prints = F.pandas_udf(compute, "long")(docs["text"])
    return keyed(docs, docs["doc_id"].alias("doc_id"), prints.alias("fingerprint"))


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all distinct fingerprints at two or fewer differing bits.

    Every pair is itself within that distance. Pairs that others already
    connect may be missing in very large groups.
    """
    # The bit left out (-1: none) is part of the signature, and its value tells the two sides apart.
    index = _spread(fingerprints).selectExpr("fingerprint", "explode(array(0, 1)) AS half").selectExpr(
        "fingerprint", "half", f"{_HALF} AS bits", "explode(sequence(-1, 31)) AS wildcard"
    ).selectExpr(
        "fingerprint",
        "CASE WHEN wildcard < 0 THEN bits ELSE bits & ~shiftleft(1L, wildcard) END | shiftleft(CAST(half * 33 + wildcard + 1 AS BIGINT), 32) AS signature",
    )
    shared = persisted(
        index.groupBy("signature").agg(F.count("*").alias("members"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("members > 1"),
        "shared-signatures",
    )
    near = "bit_count(a ^ b) <= 2"
    pairs = shared.where("members = 2").select("a", "b").where(near)
    members = persisted(
        index.join(shared.where("members > 2").select("signature", "members"), "signature"), "signature-members"
    )
    few = members.where(F.col("members") <= PAIRED_GROUP)
    joined = few.select("signature", F.col("fingerprint").alias("a")).join(
        few.select("signature", F.col("fingerprint").alias("b")), "signature"
    ).where("a < b").where(near).where(_TELLS_APART).select("a", "b")
    many = members.where(F.col("members") > PAIRED_GROUP).select("fingerprint").distinct()
    return pairs.unionByName(joined).unionByName(neighbour_links(many)).distinct()


def _spread(fingerprints: DataFrame) -> DataFrame:
    """The rows dealt over all shuffle partitions: each is about to become 66, and few small files would mean few large tasks."""
    return fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")


def neighbour_links(fingerprints: DataFrame) -> DataFrame:
    """Pairs that connect fingerprints at two or fewer differing bits, without comparing all with all.

    Two such fingerprints have a common neighbour at one bit or less from both,
    and any two with a common neighbour are within two bits. Linking the members
    of each neighbourhood (65 at most) to its smallest one connects them all.
    """
    around = _spread(fingerprints).selectExpr("fingerprint AS b", "explode(sequence(-1, 63)) AS bit").selectExpr(
        "b", "CASE WHEN bit < 0 THEN b ELSE b ^ shiftleft(1L, bit) END AS neighbour"
    )
    groups = around.groupBy("neighbour").agg(F.collect_list("b").alias("members")).where("size(members) > 1")
    return groups.selectExpr("array_min(members) AS a", "explode(members) AS b").where("a < b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document with its ``fingerprint`` and ``component_id``, its group of near-duplicates.

    Fingerprints at two or fewer differing bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links can reach, the
    document's own included.

    NULL, empty and blank texts have fingerprint 0, which is linked like any
    other. Repeated rows come out as often as they went in. A row without an id
    takes part and gets the smallest id of its group, NULL if none has one. An
    empty table gives no rows. Other columns are ignored.
    """
    return _grouped(docs, shingle_words).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near-duplicates, with all columns of ``docs``.

    The one with the smallest ``doc_id`` stays; where several rows share it, the
    one with the smallest row hash. Where no row of a group has an id, one stays.
    """
    found = _grouped(docs, shingle_words)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash", "id_key")).alias("k"))
    return keep_rows(docs, first.select("k.id_key", "k.row_hash"), once=True)


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    prints = persisted(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = persisted(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = persisted(near_links(distinct.select("fingerprint")), "near-links")
    components = connected(links)  # only fingerprints that have a link
    grouped = distinct.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint")
