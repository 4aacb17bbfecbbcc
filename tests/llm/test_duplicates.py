import hashlib
import random
import re

import pytest
import xxhash

from starmart.llm import chunk_dedup, simhash
from starmart.llm.components import connected


def plain_fingerprint(text, size=3):
    """The definition, word by word and bit by bit."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def test_fingerprints_follow_the_definition(spark, odd):
    texts = [r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").limit(150).collect()]
    for text in [*texts, None, "", "One", "one Two", "a b c d", "İ É x y", "a\x1cb c d e"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("stretch", [1, 7, 64])
@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_do_not_depend_on_the_stretches_read(monkeypatch, stretch, size):
    monkeypatch.setattr(simhash, "STRETCH_BYTES", stretch)
    rng = random.Random(stretch)
    for count in [*range(8), 200]:
        text = "".join(rng.choice([" ", "  ", "\n"]) + "Ab" * rng.randint(1, 9) for _ in range(count)) + " " * rng.randint(0, 9)
        assert simhash.fingerprint(text, size) == plain_fingerprint(text, size)


@pytest.mark.parametrize("paired_group", [0, 3, 1000])
def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch, paired_group):
    monkeypatch.setattr(simhash, "PAIRED_GROUP", paired_group)
    rng = random.Random(paired_group)
    prints = set()
    for _ in range(40):
        centre = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            prints.add(centre)
            for _ in range(rng.randint(1, 3)):
                centre ^= 1 << rng.randrange(64)
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {(r["a"], r["b"]) for r in links} <= set(close)
    assert plain_components([tuple(r) for r in links], signed) == plain_components(close, signed)


def test_components_of_chains_rings_and_stars(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(300, 400)] + [(i, i % 7) for i in range(7, 60)] + [(500 + i, 500 + (i * 7 + 1) % 50) for i in range(50)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    found = connected(spark.createDataFrame(edges, "a long, b long")).collect()
    edges = [(a, b) for a, b in edges if a != b]
    nodes = {n for edge in edges for n in edge}
    assert {r["node"]: r["component"] for r in found} == plain_components(edges, nodes)
    assert len(found) == len(nodes)


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    found = simhash.near_duplicates(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r["component_id"] for r in found if r["doc_id"] in (0, 1, 2, 3)} == {0}
    assert [r["component_id"] for r in found if r["doc_id"] == 4] == [4, 4, 4]
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len({r["component_id"] for r in found}) and ids.count(0) == ids.count(4) == 1
    assert simhash.near_duplicates(no_docs).count() == simhash.drop_near_duplicates(no_docs).count() == 0


def test_exact_groups_of_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(50, "A"), (51, "É"), (52, "WORD " * 30_000)], "doc_id long, text string"), allowMissingColumns=True)
    groups = {}
    for r in docs.select("doc_id", "text").collect():
        groups.setdefault(re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""), []).append(r["doc_id"])
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = [tuple(r) for r in chunk_dedup.duplicate_groups(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = chunk_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert chunk_dedup.duplicate_groups(no_docs).count() == chunk_dedup.drop_duplicates(no_docs).count() == 0


def test_chunks_make_up_the_text_and_move_with_it(spark):
    rng = random.Random(6)
    text = " ".join("".join(rng.choices("abcdeiou", k=rng.randint(1, 9))) for _ in range(20_000))
    docs = spark.createDataFrame([(text,), ("inserted words " + text,), ("x" * 30_000,)], "text string")
    one, moved, solid = (r[0] for r in docs.select(chunk_dedup.chunks(docs["text"])).collect())
    assert "".join(one) == text and len(solid) == 4
    assert len(set(one) & set(moved)) > 0.9 * len(one)


def test_colliding_chunk_hashes_do_not_merge_texts(spark):
    rows = [("1", 1, [(7, b"a")]), ("2", 2, [(7, b"b")]), ("3", 3, [(7, b"a")]), ("4", 4, [(8, b"c")])]
    made_up = spark.createDataFrame(rows, "id_key string, row_hash long, recipe array<struct<id:long,digest:binary>>")
    ids = {r["id_key"]: r["chunk_ids"] for r in chunk_dedup.verified(made_up).collect()}
    assert ids["1"] == ids["3"] and ids["1"] != ids["2"] and ids["4"] not in (ids["1"], ids["2"])
