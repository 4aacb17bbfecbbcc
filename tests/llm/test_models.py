import os
import random
import time
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, quality, queries
from starmart.llm.block_labeller import BlockLabeller, _padded, example_page, extract_main_text, features, main_texts, trained_labeller
from starmart.llm.html_blocks import blocks


def test_blocks_of_broken_markup():
    page = "<div class='a'>one &amp; <b>t</b>wo<br>three<p>four<p>five</div><script>if (a<b) '</p>'</script>six <!-- x --> &nbsp; seven<li>8 < 9"
    assert [text for _, text, _ in blocks(page)] == ["one & two three", "four", "five", "six seven", "8 < 9"]
    assert blocks("") == blocks("<<<>>>")[1:] == []
    assert [t for _, t, _ in blocks('<p title="a>b">x</p><p "unclosed>y')][0] == "x"


def test_gradients_equal_differences():
    rng = np.random.default_rng(5)
    model, made = BlockLabeller(3), [example_page(rng) for _ in range(3)]
    x, mask = _padded([features(page) for page, _ in made])
    main = np.zeros(mask.shape, bool)
    for column, (_, labels) in enumerate(made):
        main[: len(labels), column] = labels
    slopes = model.gradients(x, mask, main)[1]
    for name, weights in model.weights.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), weights.shape)
        own, losses = weights[at], []
        for change in (0.01, -0.01):
            weights[at] = own + change
            losses.append(model.gradients(x, mask, main)[0])
        weights[at] = own
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02, abs=1e-4)


def test_labelling_equals_the_forward_pass_of_training():
    rng, model = np.random.default_rng(6), trained_labeller()
    pages = [example_page(rng)[0] for _ in range(5)]
    x, mask = _padded([features(page) for page in pages])
    odds = model._forward(x, mask)[0]
    for column, found in enumerate(model.scores([*pages, []])[:-1]):
        np.testing.assert_allclose(found, odds[: len(found), column], atol=1e-3)


def test_labeller_on_layouts_it_has_not_seen():
    rng, model, wrong, total = np.random.default_rng(77), trained_labeller(), 0, 0
    for _ in range(150):
        page, labels = example_page(rng)
        wrong += int(((model.scores([page])[0] > 0) != np.array(labels)).sum())
        total += len(labels)
    assert wrong / total < 0.01


class ArticleText(HTMLParser):
    """The text inside ``article`` elements, by the standard library's parser."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.skipped, self.parts = 0, 0, []

    def handle_starttag(self, tag, attrs):
        self.depth += tag == "article"
        self.skipped += tag in ("script", "style")
        if tag not in ("b", "i", "a", "em", "strong", "span"):
            self.parts.append(" ")

    def handle_endtag(self, tag):
        self.handle_starttag("/" + tag if tag not in ("b", "i", "a", "em", "strong", "span") else tag, [])
        self.depth -= tag == "article"
        self.skipped -= tag in ("script", "style")

    def handle_data(self, data):
        if self.depth and not self.skipped:
            self.parts.append(data)


def test_articles_of_all_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").where("html LIKE '%<article>%</article>%'")
    compared = 0
    for r in extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        parser = ArticleText()
        parser.feed(r["html"])
        assert r["text"] == " ".join("".join(parser.parts).split()) and r["n_chars"] == len(r["text"])
        compared += 1
    assert compared > 100


@pytest.mark.parametrize("kind", ["unclosed tags", "nested elements", "short paragraphs", "open quotes"])
def test_very_long_pages(kind):
    """Two million characters of markup made up to be hard to read."""
    page = {
        "unclosed tags": "<p>kept</p>" + "<a " * 700_000,
        "nested elements": "<div>" * 180_000 + "kept" + "</div>" * 180_000 + "<p>after</p>",
        "short paragraphs": "<p>a word</p>" * 150_000,
        "open quotes": "<p>kept</p>" + "<a href='x>" * 90_001 + "<b title=\"y>" * 90_001,
    }[kind]
    started = time.monotonic()
    found = blocks(page)
    assert len(trained_labeller().scores([found])[0]) == len(found)
    assert time.monotonic() - started < 60
    assert found[0][1] in ("kept", "a word") and max(len(path) for path, _, _ in found) <= 100
    assert kind != "nested elements" or [text for _, text, _ in found] == ["kept", "after"]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>"), (3, "u", "text only, no markup at all."), (3, "u", "text only, no markup at all."), (4, "u", "<article>" + "<p>a made-up line</p>" * 5000)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()
    assert len(found) == 6 and sorted(r["n_chars"] for r in found)[:3] == [0, 0, 0]
    assert main_texts(["<article><h1>A</h1><p>B c.</p></article>"], trained_labeller()) == ["A B c."]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_held_out_language_accuracy(spark, sf001):
    found = queries.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.min("score"), F.max("score")).first()
    assert held[0] > 0.99 and 0 <= held[1] <= held[2] <= 1


def test_languages_of_odd_documents(spark, odd_docs, no_docs):
    rng = random.Random(1)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(60)] for lang, letters in (("aa", "abcdef"), ("bb", "fghijk"))}
    rows = [(" ".join(rng.choices(own, k=80)), lang) for lang, own in words.items() for _ in range(30)]
    filters = language.learn(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert filters.languages == ["aa", "bb"]
    assert [filters.predict(text)[0] for text, _ in rows] == [lang for _, lang in rows]
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(odd_docs, filters, "doc_id").collect()}
    assert found[0] == found[1] == found[3] == ("und", 0.0)
    assert found[4][0] in ("aa", "bb") and all(0 <= s <= 1 for _, s in found.values())
    assert language.predict(no_docs, filters, "doc_id").count() == 0
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.predict(odd_docs, nothing, "doc_id").collect()} == {"und"}


def test_few_short_texts_keep_ngrams_seen_once(spark):
    """Made-up languages: one has a single text in which no n-gram repeats."""
    rows = [("lorem ipsum dolor sit amet " * 20, "aa")] * 20 + [("quick brown fox jumps", "bb")]
    filters = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert filters.predict("a brown fox")[0] == "bb" and filters.predict("dolor sit")[0] == "aa"


def test_ngrams_belong_to_every_language_that_uses_them():
    """Three made-up related languages share all n-grams of a text; a fourth is the most common."""
    texts = {"aa": "shared words", "bb": "shared words", "cc": "shared words", "dd": "quite other text " * 9}
    filters = language.LanguageFilters.build({lang: np.unique(language.gram_codes(text), return_counts=True) for lang, text in texts.items()})
    found, score = filters.predict("shared words")
    assert found in ("aa", "bb", "cc") and abs(score - 1 / 3) < 0.01


def test_bloom_counts_are_corrected_for_false_positives():
    codes = np.arange(1, 200_001, dtype=np.uint64) * np.uint64(7919)
    filters = language.LanguageFilters.build({"aa": (codes, np.full(200_000, 2)), "bb": (codes[:10] + np.uint64(1), np.full(10, 2))})
    assert 0.05 < filters.false_rate[0] < 0.2 and filters.false_rate[1] < 1e-6


def test_quality_on_held_out_labels(spark, sf001):
    base = os.path.join(os.path.dirname(sf001), "sf0.1")
    docs, labels = spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet")
    seen = F.crc32(F.col("doc_id").cast("string")) % 4 != 0
    scores = quality.score(docs, quality.learn(docs, labels.where(seen))).join(labels.where(~seen), "doc_id")
    fit = F.col("quality").eqNullSafe(1) & F.col("toxic").eqNullSafe(0)
    row = scores.agg(
        F.avg(F.when(fit, F.col("accepted").cast("double"))), F.avg(F.when(~fit, (~F.col("accepted")).cast("double")))
    ).first()
    assert row[0] > 0.98 and row[1] > 0.9


def test_quality_of_odd_documents(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, None), (2, None, None), (None, 0, 0), (4, 0, 1), (4, 1, 0), (99, 0, 0)], "doc_id long, quality int, toxic int")
    found = quality.score(odd_docs, quality.learn(odd_docs, labels)).collect()
    assert len(found) == odd_docs.count() and all(0 <= r["unfit"] <= 1 for r in found)
    kept = quality.accepted(odd_docs, labels)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r["accepted"] for r in found)
    assert quality.accepted(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert quality.accepted(no_docs, labels).count() == 0


def test_sparse_sections_shrink_towards_their_host(spark):
    """Made-up evidence: one host full of unfit documents, with a section that holds a single one."""
    rows = [(i, "bad!" if i % 2 else "good", "x", "a") for i in range(400)] + [(1000 + i, "bad!", "x", "b") for i in range(300)] + [(2000, "good", "y", "b")]

    still = np.zeros(len(quality.shape_features("")))
    classifier = quality.TextClassifier({quality.word_features("bad!")[0]: 0}, still, still + 1, np.append(still, 4.0), -2.0)
    found = quality.score(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), classifier)
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert by_id[0]["host_rate"] < by_id[2000]["section_rate"] < by_id[1000]["section_rate"]
    assert by_id[2000]["unfit"] > by_id[0]["unfit"]
