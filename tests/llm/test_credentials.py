import re

from pyspark.sql import functions as F

from starmart.llm import credentials as c

BASE = {
    "assign": r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def plain_spans(text):
    """The base spans by their definition."""
    found = []
    for rank, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


#: All credentials are made up for the test.
ACCESS = "AKIA" + "Q7ZP" * 4
KEY = "aB3dE6gH9jK2mN5pQ8rS1tU4vW7xY0zA3bC6dE9f"
TEXTS = [
    f"id {ACCESS} key {KEY} at https://store.example.com/x and done",
    f"id {ACCESS}" + " filler" * 200 + f" key {KEY}",
    f"key {KEY} and 10.0.0.1:80 without an identifier",
    "secret=token: abcdefgh password = 'hunter22' API_KEY:\"abc\" apikey==xyz123",
    "token=ab token=abcdef é🙂 token=abcdef " + "0123456789abcdef" * 2 + " AKIAAKIA" + "0" * 16,
    "deadbeef" * 3 + "g" + "deadbeef" * 2 + ("Passwd:secret=abc def " * 50),
    "🙂" * 500 + f" {ACCESS} 10.1.2.3",
    "password=hunter22 for https://store.example.com/x",
    f"password=hunter22 {KEY} " + "deadbeef" * 4,
    "see https://store.example.com/x or 10.0.0.1, checksum " + "deadbeef" * 4,
]


def test_base_spans_follow_the_definition(spark, odd_docs, odd):
    made_up = spark.createDataFrame(list(enumerate(TEXTS, 100)), "doc_id long, text string")
    real = spark.read.parquet(f"{odd}/documents.parquet")
    for docs in (odd_docs, made_up, real):
        texts = sorted((r["doc_id"] or -1, plain_spans(r["text"])) for r in docs.select("doc_id", "text").collect())
        found = sorted((r["doc_id"] or -1, sorted(map(tuple, r["base"]))) for r in c.find_secrets(docs).collect())
        assert found == texts


def test_a_key_may_follow_an_equals_sign(spark):
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={KEY}\nPADDED={KEY[::-1]}="
    found = c.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert found.select(c.joined(F.col("weak"))).first()[0] == f"key:{text.index(KEY)}:{text.index(KEY) + 40}"


def test_weak_parts_need_a_part_with_another_role_near_them(spark, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = c.find_secrets(docs).select("doc_id", c.joined(F.col("weak")).alias("weak")).collect()
    weak = {r["doc_id"]: r["weak"] for r in found}
    key, url = TEXTS[0].index(KEY), TEXTS[0].index("https")
    assert weak[0] == f"key:{key}:{key + 40},endpoint:{url}:{url + 27}"
    assert weak[1] == weak[3] == weak[8] == weak[9] == ""
    assert weak[2] == "key:4:44,endpoint:49:60"
    assert weak[7] == "endpoint:22:49"
    assert weak[6].startswith("endpoint:522:")
    assert c.find_secrets(no_docs).count() == 0


def test_long_endpoints_are_linked_by_their_end_and_their_inside(spark):
    url = "https://store.example.com/" + "path/" * 1000
    texts = [f"{url} {ACCESS}", f"{url}?id={ACCESS}&x={'path/' * 1000}", f"{ACCESS} {url}", url + " filler" * 60 + f" {ACCESS}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["weak"] for r in c.find_secrets(docs).select("doc_id", c.joined(F.col("weak")).alias("weak")).collect()}
    assert found == {0: f"endpoint:0:{len(url)}", 1: f"endpoint:0:{len(texts[1])}", 2: f"endpoint:21:{len(texts[2])}", 3: ""}


def test_a_text_with_very_many_matches(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK_MATCHES", 64)
    text = ("0123456789abcdef01234567 é " * 20_000) + " token=abcdef"
    (found,) = c.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted(map(tuple, found.base)) == plain_spans(text)
