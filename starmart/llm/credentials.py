"""Secret scan with multipart credential linking.

Three kinds of spans are reported wherever they stand: assignments of a secret,
access identifiers and long hexadecimal runs. Other parts of a credential say
little alone: an unlabelled 40-character key, a service endpoint. They are
reported only near a part with another role in the same credential, found by an
interval join within a scope of a few hundred characters. The roles are access
identifier, secret (assigned or unlabelled) and endpoint. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import keyed, persisted

#: Group 2 is the assigned value, reported from MIN_VALUE characters on.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 6
#: Whole runs of at least 20 and 24 characters.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Weak parts: an unlabelled secret key, and an endpoint (URL, or IPv4 address with optional port).
#: A key may follow an equals sign (NAME=key); one before it is padding of longer data.
KEY = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"""https?://[A-Za-z0-9][^\s"'<>]*|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b(?::[0-9]{1,5})?"""

#: Matches whose positions are summed up together.
BLOCK_MATCHES = 256

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "key", "endpoint"]

#: What a kind is in a credential. Hexadecimal runs have no role: most are checksums.
ROLES = {"assign": "secret", "access": "identifier", "key": "secret", "endpoint": "endpoint"}

#: Parts of one credential lie at most this many characters apart.
SCOPE_CHARS = 400


def spans(text: Column, pattern: str, kind: str) -> Column:
    """Start and end (code points, end exclusive) of each leftmost match of ``pattern`` that doesn't overlap the last.

    The text between the matches gives the positions: a match begins after all
    matches and gaps before it. They are summed up in blocks of matches first and
    then over the blocks, as a list that grows by one is copied each time.
    """
    gaps = F.transform(F.split(text, pattern), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))), lambda s: s["match"].isNotNull())

    def blocks(all_steps: Column) -> Column:
        last = F.floor(F.greatest(F.size(all_steps) - 1, F.lit(0)) / BLOCK_MATCHES).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(all_steps, b * BLOCK_MATCHES + 1, BLOCK_MATCHES))

    begin = lambda kind: F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    spanned = lambda start, end, match: F.struct(start.alias("start"), end.alias("end"), match.alias("match"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["match"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(spanned(start, end, step["match"]))).alias("spans"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: spanned(state["at"] + s["start"], state["at"] + s["end"], s["match"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], F.array(moved)).alias("spans"))

    span = "struct<start:int,end:int,match:string>"
    # As the only element of an array, the steps are a value here; else each block would search the text again.
    dealt = F.flatten(F.transform(F.array(steps), blocks))
    within = F.transform(dealt, lambda block: F.aggregate(block, begin(f"array<{span}>"), add))
    located = F.aggregate(within, begin(f"array<array<{span}>>"), append, lambda state: F.flatten(state["spans"]))
    if kind == "assign":
        located = F.filter(located, lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_VALUE)
    rank = KINDS.index(kind)
    found = F.transform(located, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))
    # Most texts hold no match; one search is all that they cost.
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int>>"))


def joined(found: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind, separated by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])))


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """``doc_id``, the ``base`` spans and the linked ``weak`` spans of every document.

    Both are arrays of ``(start, rank, end)``; ``rank`` is the kind's place in
    ``KINDS``. Positions count code points.

    A NULL or empty text has no spans. Repeated rows come out as often as they
    went in, with equal spans. Rows without an id are scanned like any other.
    Texts of any length are searched whole, in time that grows with their length.
    An empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    read = keyed(docs.select("doc_id", text.alias("text")), F.col("doc_id"), F.col("text"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    strong = [spans(F.col("text"), pattern, kind) for pattern, kind in ((ASSIGN, "assign"), (ACCESS, "access"), (HEX, "hex"))]
    found = persisted(
        read.select(
            "id_key", "row_hash", "doc_id",
            F.concat(*strong).alias("base"),
            F.concat(spans(F.col("text"), KEY, "key"), spans(F.col("text"), ENDPOINT, "endpoint")).alias("parts"),
        ),
        "secret-parts",
    )
    linked = _linked(found, scope_chars)
    return found.join(linked, ["id_key", "row_hash"], "left").select("doc_id", "base", F.coalesce("weak", none).alias("weak"))


def _linked(found: DataFrame, scope_chars: int) -> DataFrame:
    """The weak parts within ``scope_chars`` of a part of the same text that has another role.

    An interval join: both sides are dealt by text and stretch of
    ``scope_chars`` characters, a part to all stretches it touches and a partner
    to all that it can reach. Pairs that meet in several stretches count once.
    """
    key = ["id_key", "row_hash"]
    role = lambda span: F.get(F.array(*[F.lit(ROLES.get(k)) for k in KINDS]), span["rank"])
    # Most texts with a weak part hold nothing that it could belong to.
    roles = F.array_compact(F.array_distinct(F.transform(F.concat("base", "parts"), role)))
    with_parts = found.where((F.size("parts") > 0) & (F.size(roles) > 1)).dropDuplicates(key)
    part = with_parts.select(*key, F.explode("parts").alias("part"))
    touched = F.expr(f"explode(sequence(part.start DIV {scope_chars}, part.end DIV {scope_chars}))")
    partner = with_parts.select(*key, F.explode(F.concat("base", "parts")).alias("partner")).where(role(F.col("partner")).isNotNull())
    reach = F.expr(f"explode(sequence(greatest(partner.start - {scope_chars}, 0) DIV {scope_chars}, (partner.end + {scope_chars}) DIV {scope_chars}))")
    near = part.withColumn("stretch", touched).join(partner.withColumn("stretch", reach), [*key, "stretch"]).where(
        (role(F.col("part")) != role(F.col("partner")))
        & (F.col("part.start") <= F.col("partner.end") + scope_chars)
        & (F.col("partner.start") <= F.col("part.end") + scope_chars)
    )
    return near.groupBy(*key).agg(F.collect_set("part").alias("weak"))
