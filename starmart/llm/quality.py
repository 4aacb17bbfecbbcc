"""Quality classifier with hierarchical empirical Bayes priors for hosts and their sections.

A text classifier gives each document its own evidence of being unfit: low
quality or toxic. How common unfit documents are on its host, and in its
section of the host, is estimated over all documents by grouped aggregation.
Sparse sections shrink towards their host and sparse hosts towards the whole
corpus, by as much as the data themselves suggest. Evidence and prior add up as
log odds.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.common import keep_rows, keyed, persisted

#: Labelled documents that the text classifier learns from, at most.
SAMPLE_LABELS = 20_000

#: Words are hashed to this many features; those that tell classes apart by this many standard errors count.
WORD_FEATURES = 1 << 20
MIN_Z = 4.5
MIN_DOCUMENTS = 5
MAX_WORDS = 500

#: Documents whose probability of being unfit is above this are rejected.
REJECT_ABOVE = 0.5

_STRIPPED = string.punctuation + "“”«»„…"
#: Character classes: 0 other, 1 letter, 2 upper-case letter, 3 digit, 4 white space, 5 ASCII punctuation.
_CLASSES = np.array(
    [
        2 if c.isupper() else 1 if c.isalpha() else 3 if c.isdigit() else 4 if c.isspace() else 5 if c in string.punctuation else 0
        for c in map(chr, range(0x3000))
    ],
    dtype=np.uint8,
)


def word_features(text: str) -> list[int]:
    """The distinct features of a text's words, lower-cased and without punctuation around them."""
    words = {word.strip(_STRIPPED) for word in set(text.lower().split())}
    return sorted({zlib.crc32(word.encode("utf-8", "replace")) & (WORD_FEATURES - 1) for word in words if word})


def shape_features(text: str) -> list[float]:
    """How a text looks: its length, word length, and shares of capitals, digits, signs and repeated words."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    kinds = np.bincount(_CLASSES[np.minimum(points, len(_CLASSES) - 1)], minlength=6) / max(1, len(points))
    words = text.split()
    distinct = len(set(words)) / max(1, len(words))
    letters = kinds[1] + kinds[2]
    return [
        float(np.log1p(len(words))), len(text) / max(1, len(words)), kinds[2] / max(letters, 1e-3), kinds[3], kinds[5], float(kinds[5] > 0.08),
        kinds[0], distinct, float(not words),
    ]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class TextClassifier:
    """Logistic regression on the shape of a text and on the words that tell the classes apart."""

    words: dict[int, int] = field(default_factory=dict)
    mean: np.ndarray = field(default_factory=lambda: np.zeros(0))
    scale: np.ndarray = field(default_factory=lambda: np.ones(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = -3.0

    @classmethod
    def fit(cls, words: list[int], present: np.ndarray, shapes: np.ndarray, unfit: np.ndarray) -> TextClassifier:
        """From labelled documents: which of ``words`` each has, and its shape. Without both classes, everything counts as fit."""
        if not 0 < unfit.sum() < len(unfit):
            return cls()
        mean, scale, rate = shapes.mean(axis=0), shapes.std(axis=0) + 1e-6, unfit.mean()
        size = 1 + shapes.shape[1] + len(words)
        weights, penalty = np.zeros(size), np.full(size, 0.3)
        weights[0], penalty[0] = np.log(rate / (1 - rate)), 0
        for _ in range(15):  # Newton's method, summed up over blocks of documents
            slope, curve = penalty * weights, np.diag(penalty + 1e-6)
            for at in range(0, len(unfit), 2048):
                block = slice(at, at + 2048)
                shape = np.clip((shapes[block] - mean) / scale, -8, 8)
                x = np.hstack([np.ones((len(shape), 1)), shape, present[block]])
                p = _sigmoid(x @ weights)
                slope += x.T @ (p - unfit[block])
                curve += (x * (p * (1 - p))[:, None]).T @ x
            step = np.linalg.solve(curve, slope)
            weights -= step
            if np.abs(step).max() < 1e-4:
                break
        return cls({word: i for i, word in enumerate(words)}, mean, scale, weights[1:], float(weights[0]))

    def log_odds(self, text: str | None) -> float:
        """The evidence that a text is unfit, as log odds."""
        if not len(self.weights):
            return self.intercept
        text = text or ""
        shape = np.clip((np.array(shape_features(text)) - self.mean) / self.scale, -8, 8)
        found = [self.words[w] + len(shape) for w in word_features(text) if w in self.words]
        return float(self.intercept + shape @ self.weights[: len(shape)] + self.weights[found].sum())


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_LABELS) -> TextClassifier:
    """Fit the text classifier on up to about ``sample`` labelled documents, read whole.

    Features are computed and chosen in the tasks; the driver gets the chosen
    ones of the sample.
    Labels with neither value, or for documents that aren't there, are left out.
    """
    unfit = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = labels.where("doc_id IS NOT NULL AND (quality IS NOT NULL OR toxic IS NOT NULL)").groupBy("doc_id").agg(F.max(unfit).alias("unfit"))
    count = known.count()
    chosen = known.where((F.xxhash64("doc_id").bitwiseAND(0xFFFFFFFF)) <= int(min(1.0, sample / max(1, count)) * 0xFFFFFFFF))

    def features(batches):
        for pdf in batches:
            texts = pdf["text"].fillna("")
            yield pd.DataFrame({"unfit": pdf["unfit"], "words": texts.map(word_features), "shape": texts.map(shape_features)})

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("unfit", "text")
    found = persisted(rows.mapInPandas(features, "unfit boolean, words array<int>, shape array<double>"), "quality-sample")
    words = _telling_words(found)
    has = F.array_intersect("words", F.lit(words).cast("array<int>"))
    few = found.select("unfit", "shape", has.alias("words")).toPandas()
    if not len(few):
        return TextClassifier()
    column = {word: i for i, word in enumerate(words)}
    present = np.zeros((len(few), len(words)), np.uint8)
    for row, own in zip(present, few["words"], strict=True):
        row[[column[w] for w in own]] = 1
    return TextClassifier.fit(words, present, np.stack(few["shape"].to_list()), few["unfit"].to_numpy(float))


def _telling_words(found: DataFrame) -> list[int]:
    """The word features that fit and unfit documents differ in most, and surely."""
    weight = F.size("words").cast("double")
    total = found.agg(F.sum(weight), F.sum(weight * F.col("unfit").cast("int"))).first()
    if not total[0] or not 0 < total[1] < total[0]:
        return []
    # Longer documents have more words of either kind; their own rate is the yardstick.
    usual = total[1] / total[0]
    seen = found.select("unfit", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.count_if("unfit").alias("bad"))
    z = F.abs(F.col("bad") - F.col("n") * usual) / F.sqrt(F.col("n") * usual * (1 - usual))
    telling = seen.where(F.col("n") >= MIN_DOCUMENTS).select("word", z.alias("z")).where(F.col("z") >= MIN_Z)
    return [r["word"] for r in telling.sort(F.desc("z"), "word").limit(MAX_WORDS).collect()]


def _logit(p: Column) -> Column:
    bounded = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), p))
    return F.log(bounded / (1 - bounded))


def _strength(groups: DataFrame, rate: float) -> float:
    """How many documents the prior of a group is worth, from how much the groups' rates differ (method of moments)."""
    row = groups.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.pow(F.col("unfit") / F.col("n") - rate, 2)).alias("spread"), F.count("*").alias("groups")
    ).first()
    if not row["n"] or row["groups"] < 2:
        return 100.0
    chance = rate * (1 - rate)
    between = max(row["spread"] / row["n"] - chance * row["groups"] / row["n"], chance / 1e4)
    return min(1e4, max(1.0, chance / between - 1))


def score(docs: DataFrame, classifier: TextClassifier, host: str = "source", section: str = "lang") -> DataFrame:
    """Keys, ``doc_id``, ``evidence``, ``host_rate``, ``section_rate``, ``unfit`` and ``accepted`` of every document.

    ``host`` and ``section`` name the columns with the site and its part. The
    rates are the shrunk shares of unfit documents; ``unfit`` is the
    probability that evidence and prior give together.

    NULL and empty texts are judged by their shape, as empty. Documents without
    host or section form groups of their own. Repeated rows get equal scores
    and each count towards the rates. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)  # a few hundred weights

    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.log_odds(t) for t in texts], dtype=float)

    found = F.pandas_udf(evidence, "double").asNondeterministic()(docs["text"])
    site = [F.coalesce(docs[c].cast("string"), F.lit("")).alias(name) for c, name in ((host, "host"), (section, "section"))]
    judged = persisted(keyed(docs, docs["doc_id"].alias("doc_id"), *site, found.alias("evidence")), "quality-evidence")
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = persisted(judged.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("unfit")), "quality-sections")
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("unfit").alias("unfit"))
    total = sections.agg(F.sum("n"), F.sum("unfit")).first()
    rate = min(1 - 1e-4, max(1e-4, (total[1] or 0.0) / max(1, total[0] or 0)))
    of_host, of_section = _strength(hosts, rate), _strength(sections, rate)
    host_rates = hosts.select("host", ((F.col("unfit") + of_host * rate) / (F.col("n") + of_host)).alias("host_rate"))
    rates = sections.join(host_rates, "host").withColumn(
        "section_rate", (F.col("unfit") + of_section * F.col("host_rate")) / (F.col("n") + of_section)
    ).select("host", "section", "host_rate", "section_rate")
    log_odds = F.col("evidence") + _logit(F.col("section_rate")) - _logit(F.lit(rate))
    return (
        judged.join(rates, ["host", "section"])
        .withColumn("unfit", 1 / (1 + F.exp(-log_odds)))
        .withColumn("accepted", F.col("unfit") <= REJECT_ABOVE)
        .drop("host", "section")
    )


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of ``docs`` that the classifier accepts, with all their columns."""
    return keep_rows(docs, score(docs, learn(docs, labels)).where("accepted"))
