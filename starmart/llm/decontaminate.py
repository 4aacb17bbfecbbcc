"""Benchmark decontamination by pigeonhole edit matching.

A benchmark item may occur in a text with up to ``k`` edits. Cut into ``k + 1``
pieces, at least one of them must then occur exactly. One pass over each text
finds all exact piece hits with an Aho-Corasick automaton, and every hit is
verified with Myers' bit-parallel edit distance around the place it points to.

Short items occur by chance inside other words. So an end of an occurrence that
cuts a word counts as an edit: an item too short for any edit must stand as whole
words, and a long one may lose an end.

The benchmark is the query set. It goes to the tasks in blocks of bounded size,
each with its own pass over the corpus, so neither a broadcast nor a task's memory
grows with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import persisted

#: Edits allowed per character of an item: one in fifteen, so that pieces have about 15 characters.
ERROR_RATE = 1 / 15

#: Characters of benchmark text searched for in one pass; a task takes about 130 MB for them.
BLOCK_CHARS = 2_000_000

SPACE = re.compile(r"\s")

#: A character of a word, in scripts that put spaces between words (not Thai, Lao, Burmese, Khmer, Chinese or Japanese).
WORD = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

_MATCHES = "array<struct<item_id:{id},distance:int,match_start:long,match_end:long>>"


def folded(text: str) -> str:
    """Lower-case with plain spaces, character by character, so that positions stay those of ``text``."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return SPACE.sub(" ", lower)


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal size that make up ``item``, with their offsets."""
    borders = [i * len(item) // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(borders, borders[1:], strict=False)]


def cuts_word(text: str, at: int) -> int:
    """1 if a border before character ``at`` of ``text`` would lie inside a word, else 0."""
    return int(0 < at < len(text) and WORD.match(text[at - 1]) is not None and WORD.match(text[at]) is not None)


def myers_search(masks: dict[str, int], size: int, text: str, begin: int, stop: int, errors: int) -> tuple[int, int]:
    """(fewest edits, end) of a pattern of ``size`` characters within ``text[begin:stop]``, with ``errors`` at most.

    ``masks`` has a bit for each position of the pattern where a character stands.
    Without an occurrence, the edits are more than ``errors``. An end that cuts a word costs an edit.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    # What it costs to start at each place. Occurrences that start later would be too short.
    starts = [cuts_word(text, at) for at in range(begin, min(begin + 2 * errors + 1, stop) + 1)]
    # Bits of the current column: where the distance rises (up) or falls (down) by one from row to row.
    up, down, edits = full, 0, size + starts[0]
    best, end = errors + 1, begin
    for i, char in enumerate(text[begin:stop], 1):
        step = starts[i] - starts[i - 1] if i < len(starts) else 0
        match = masks.get(char, 0)
        steady = match | down
        if step < 0:
            match |= 1
        same = (((match & up) + up) ^ up) | match
        rise, fall = down | (full & ~(same | up)), up & same
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full | (step > 0), (fall << 1) & full | (step < 0)
        up, down = fall | (full & ~(steady | rise)), rise & steady
        if edits < best and (cost := edits + cuts_word(text, begin + i)) < best:
            best, end = cost, begin + i
    return best, end


class Matcher:
    """Finds items of one benchmark block in texts."""

    def __init__(self, items: list[tuple], error_rate: float):
        import ahocorasick

        self.items, self.automaton = [], ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for item_id, text in items:
            item = folded(text)
            errors = int(len(item) * error_rate)
            masks: dict[str, int] = {}
            for i, char in enumerate(item if errors else ""):
                masks[char] = masks.get(char, 0) | 1 << i
            for offset, piece in pieces(item, errors):
                found.setdefault(piece, []).append((len(self.items), offset))
            self.items.append((item_id, item, errors, masks))
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str | None) -> list[tuple]:
        """(item id, edits, start, end) of the best occurrence of each item found in ``text``."""
        if not text:
            return []
        text = folded(text)
        best: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}  # per item, where the last verified window began
        for last, (size, places) in self.automaton.iter(text):
            for number, offset in places:
                _, item, errors, masks = self.items[number]
                start = last + 1 - size - offset
                if number in best and best[number][0] == 0 or tried.get(number) == start:
                    continue
                tried[number] = start
                stop = start + len(item)
                if start >= 0 and text.startswith(item, start) and not cuts_word(text, start) and not cuts_word(text, stop):
                    best[number] = (0, start, stop)
                elif errors:
                    edits, end = myers_search(masks, len(item), text, max(0, start - errors), min(len(text), stop + errors), errors)
                    if edits <= errors and (number not in best or edits < best[number][0]):
                        best[number] = (edits, max(0, start), end)
        return [(self.items[n][0], *found) for n, found in sorted(best.items())]


@lru_cache(maxsize=2)
def _matcher(items: tuple, error_rate: float) -> Matcher:
    return Matcher(list(items), error_rate)


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple]]:
    """The items that aren't blank in blocks of about ``block_chars`` characters, each small enough for the driver."""
    usable = benchmark.select("item_id", "text").where(F.length(F.trim("text")) > 0).distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // block_chars)
    for number in range(count):
        block = usable.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(count)) == number)
        items = [(r[0], r[1].strip()) for r in block.sort("item_id", "text").collect() if r[1].strip()]
        if items:
            yield items


def _finder(docs: DataFrame, block: list[tuple], error_rate: float, kind: str) -> Column:
    """The matches of one block of items in each text."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(block))

    def find(texts: pd.Series) -> pd.Series:
        matcher = _matcher(shared.value, error_rate)
        return pd.Series([matcher.matches(text) for text in texts], dtype=object)

    # Marked so that the optimizer computes it once, not again for each filter above it.
    return F.pandas_udf(find, kind).asNondeterministic()(docs["text"])


def _matched(docs: DataFrame, block: list[tuple], benchmark: DataFrame, error_rate: float) -> DataFrame:
    """``docs`` with an array column ``benchmark_matches``, empty where a text holds no item of the block."""
    kind = _MATCHES.format(id=benchmark.schema["item_id"].dataType.simpleString())
    return docs.withColumn("benchmark_matches", _finder(docs, block, error_rate, kind))


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item found in it: the best occurrence.

    ``match_start`` and ``match_end`` are character positions in the text (the
    start is exact for matches without edits) and ``distance`` counts the edits,
    at most ``error_rate`` per character of the item. An end that cuts a word is an edit too.

    NULL and empty texts match nothing, and neither do NULL and blank items.
    Repeated documents are reported each, repeated items once. An empty table on
    either side gives no rows. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    found = [_matched(texts, block, benchmark, error_rate) for block in _blocks(benchmark, block_chars)]
    found = found or [_matched(texts.limit(0), [], benchmark, error_rate)]
    return reduce(DataFrame.union, [f.select("doc_id", F.explode("benchmark_matches").alias("m")).select("doc_id", "m.*") for f in found])


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    kept = docs.select(docs["text"].alias("text"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    for number, block in enumerate(_blocks(benchmark, block_chars)):
        # Stored between the passes, so that a task has one block in memory at a time.
        kept = persisted(kept, "clean-so-far") if number else kept
        kept = _matched(kept, block, benchmark, error_rate).where(F.size("benchmark_matches") == 0).drop("benchmark_matches")
    return kept.select("row.*")
