"""Language identification with bit-sliced Bloom filters over character n-grams.

One Bloom filter serves all languages: each of its slots is a bitmask with one
bit per language. A lookup takes the slots that an n-gram hashes to and ANDs
them, which gives all languages that contain it at once. Per text, the bits are
counted by language and corrected for each filter's rate of false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import persisted

#: Characters in an n-gram, slots of the filter, and hash functions.
GRAM = 4
SLOTS = 1 << 20
HASHES = 2

#: Documents to learn from, per language. The sample is random, with a fixed seed.
SAMPLE_PER_LANGUAGE = 1_500

#: An n-gram belongs to every language in which it makes up at least this part of all n-grams.
MIN_FREQUENCY = 2e-6

#: Texts are read in stretches of this many characters to bound memory; they overlap, so no n-gram is lost.
STRETCH = 1 << 20

UNKNOWN = "und"


def gram_codes(text: str) -> np.ndarray:
    """A 64-bit code for each n-gram of a text, lower-cased, with every run of non-letters as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    plain = np.where(_letters(points), points, np.uint32(32))
    plain = np.concatenate([[32], plain, [32]]).astype(np.uint64)
    keep = np.ones(len(plain), bool)
    keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    plain = plain[keep]
    if len(plain) < GRAM:
        return np.zeros(0, np.uint64)
    codes = np.zeros(len(plain) - GRAM + 1, np.uint64)
    for i in range(GRAM):  # a prime larger than any code point keeps short grams apart
        codes = codes * np.uint64(1_114_121) + plain[i : len(plain) - GRAM + 1 + i]
    return codes


_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x3000)])


def _letters(points: np.ndarray) -> np.ndarray:
    low = points < len(_IS_LETTER)
    out = np.zeros(len(points), bool)
    out[low] = _IS_LETTER[points[low]]
    if not low.all():
        out[~low] = [chr(c).isalpha() for c in points[~low]]
    return out


def slots(codes: np.ndarray) -> list[np.ndarray]:
    """The slots that each code hashes to."""
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    bits = np.uint64(SLOTS.bit_length() - 1)
    return [(mixed >> (np.uint64(64) - bits * np.uint64(i + 1))).astype(np.int64) & (SLOTS - 1) for i in range(HASHES)]


@dataclass
class LanguageFilters:
    """The languages, the filter slots (one 64-bit mask per 64 languages), and each language's false-positive rate.

    ``usual`` is the most common language, the guess for texts too short to tell.
    """

    languages: list[str]
    planes: np.ndarray
    false_rate: np.ndarray
    usual: str = UNKNOWN

    @classmethod
    def build(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageFilters:
        """From (distinct codes, counts) per language."""
        languages = sorted(counts)
        planes = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
        for row, name in enumerate(languages):
            codes, number = counts[name]
            for slot in slots(codes[number >= MIN_FREQUENCY * number.sum()]):
                planes[row // 64, slot] |= np.uint64(1) << np.uint64(row % 64)
        filled = [((planes[row // 64] >> np.uint64(row % 64)) & np.uint64(1)).mean() for row in range(len(languages))]
        usual = max(languages, key=lambda name: counts[name][1].sum(), default=UNKNOWN)
        return cls(languages, planes, np.array(filled) ** HASHES, usual)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of the whole text and its share of the corrected counts."""
        hits, grams = np.zeros(len(self.languages)), 0
        for at in range(0, len(text or ""), STRETCH):
            codes = gram_codes(text[max(0, at - GRAM + 1) : at + STRETCH])
            grams += len(codes)
            places = slots(codes)
            for plane, masks in enumerate(self.planes):
                found = masks[places[0]]
                for place in places[1:]:
                    found = found & masks[place]
                for row in range(64 * plane, min(64 * plane + 64, len(self.languages))):
                    hits[row] += np.count_nonzero(found & (np.uint64(1) << np.uint64(row % 64)))
        if not grams or not len(hits):
            return (self.usual if any(map(str.isalpha, text or "")) else UNKNOWN), 0.0
        # Of n-grams outside a language, its filter accepts the false-positive rate.
        real = np.maximum(0.0, (hits - grams * self.false_rate) / (1 - np.minimum(self.false_rate, 0.999)))
        if not real.sum():
            return self.usual, 0.0
        best = int(np.argmax(real))
        return self.languages[best], float(real[best] / real.sum())


def learn(examples: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Fit the filters on ``text, lang`` rows: whole texts of up to ``per_language`` documents a language.

    N-grams are counted in the tasks; the driver receives the counts of the
    bounded sample. Rows without text or language are left out.
    """
    known = examples.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    # The share of documents that gives about per_language of each language.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    shares = {r["lang"]: min(1.0, per_language / r["n"]) for r in sizes.collect()}  # one row per language
    sample = known.sampleBy("lang", shares, seed=7)

    def count(rows):
        found: dict[str, dict[int, int]] = {}
        for pdf in rows:
            for text, lang in zip(pdf["text"], pdf["lang"], strict=True):
                codes, number = np.unique(gram_codes(text), return_counts=True)
                own = found.setdefault(lang, {})
                for code, n in zip(codes.view(np.int64).tolist(), number.tolist(), strict=True):
                    own[code] = own.get(code, 0) + n
        for lang, own in found.items():
            yield pd.DataFrame({"lang": lang, "code": list(own), "n": list(own.values())})

    counted = sample.select("text", "lang").mapInPandas(count, "lang string, code long, n long")
    counts = persisted(counted.groupBy("lang", "code").agg(F.sum("n").alias("n")), "gram-counts")
    # Rare n-grams stay out, measured by all n-grams of their own language: at most 1 / MIN_FREQUENCY a language remain.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("grams"))
    total = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_FREQUENCY * F.col("grams")).select("lang", "code", "n").toPandas()
    return LanguageFilters.build(
        {lang: (own["code"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy()) for lang, own in total.groupby("lang")}
    )


def predict(docs: DataFrame, filters: LanguageFilters, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` (0 to 1).

    Texts that are NULL or have no letter are ``und`` with score 0. Only the
    text decides, so repeated rows agree. An empty table gives no rows. A tie
    goes to the language that comes first by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # 8 MiB per 64 languages

    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = F.pandas_udf(guess, "lang_pred string, score double").asNondeterministic()(docs["text"])  # computed once for both
    return docs.select(*[docs[c] for c in keep], found.alias("found")).select(*keep, "found.lang_pred", "found.score")
