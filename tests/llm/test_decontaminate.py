import random

from starmart.llm import decontaminate as d


def edit_search(pattern, text):
    """Fewest edits of ``pattern`` against any stretch of ``text``, by the plain table; an end that cuts a word is one."""
    cut = [int(0 < i < len(text) and text[i - 1].isalnum() and text[i].isalnum()) for i in range(len(text) + 1)]
    row = cut
    for i, p in enumerate(pattern, 1):
        new = [i + cut[0]]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(cost + c for cost, c in zip(row, cut, strict=True))


def masks(pattern):
    found = {}
    for i, char in enumerate(pattern):
        found[char] = found.get(char, 0) | 1 << i
    return found


def test_bit_parallel_distance_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(600):
        pattern = "".join(rng.choices("abc ", k=rng.randint(1, 70)))
        errors = len(pattern) * 2 // 5
        # A window is as long as an occurrence with all errors before, in or after it.
        text = "".join(rng.choices("abc ", k=rng.randint(0, len(pattern) + 2 * errors)))
        found = d.myers_search(masks(pattern), len(pattern), text, 0, len(text), errors)[0]
        assert min(found, errors + 1) == min(edit_search(pattern, text), errors + 1)


def edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        i = rng.randrange(len(chars))
        kind = rng.randrange(3)
        if kind == 0:
            chars[i] = "#"
        elif kind == 1:
            del chars[i]
        else:
            chars.insert(i, "#")
    return "".join(chars)


def test_every_item_within_the_error_budget_is_found():
    rng = random.Random(2)
    words = "".join(rng.choices("abcdefgh ", k=4000))
    items = [(n, words[n * 100 : n * 100 + rng.randint(45, 99)].strip()) for n in range(30)]
    matcher = d.Matcher(items, 1 / 15)
    for number, item in items:
        budget = len(item) // 15
        for edits in range(budget + 1):
            text = "noise before " + edited(item, edits, rng) + " and after"
            found = {m[0]: m for m in matcher.matches(text)}
            assert number in found and found[number][1] <= edits
        far = edited(item, 0, rng)[::-1]
        assert edit_search(d.folded(item), far) <= budget or number not in {m[0] for m in matcher.matches(far)}


def test_leaks_in_odd_documents(spark, odd_docs, no_docs):
    item = "A benchmark question that is long enough to be told from chance, made up."
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    docs = odd_docs.unionByName(
        spark.createDataFrame([(90, "İ before. " + item.upper().replace(" ", "\n")), (91, item.replace("question", "questoin"))], "doc_id long, text string"),
        allowMissingColumns=True,
    )
    found = {(r["doc_id"], r["item_id"]): r for r in d.find_leaks(docs, bench).collect()}
    assert set(found) == {(90, 1), (91, 1)}
    assert found[90, 1]["distance"] == 0 and found[90, 1]["match_start"] == 10
    assert found[91, 1]["distance"] == 2
    clean = d.without_leaks(docs, bench)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert d.find_leaks(no_docs, bench).count() == 0
    nothing = bench.limit(0)
    assert d.find_leaks(docs, nothing).count() == 0 and d.without_leaks(docs, nothing).count() == docs.count()


def test_all_pairs_of_documents_and_items(spark):
    """Against the plain table for every pair, with items of any length in one block and in several."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 6)))
    items = [(n, " ".join(word() for _ in range(rng.choice([1, 2, 3, 5, 8, 12, 20])))) for n in range(40)]
    texts = []
    for _ in range(60):
        parts = [edited(item, rng.choice([0, 0, 1, 2, 4]), rng).replace("#", rng.choice("x ")) or "x" for _, item in rng.sample(items, 3)]
        texts.append(rng.choice([" ", "", " and "]).join(parts))
    expected = {
        (n, i): cost for n, text in enumerate(texts) for i, item in items if (cost := edit_search(item.strip(), text)) <= len(item.strip()) // 15
    }
    assert {len(items[i][1]) // 15 for _, i in expected} >= {0, 1, 2} and set(expected.values()) >= {0, 1, 2}
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block_chars in (10**6, sum(len(t) for _, t in items) // 3 + 1):
        found = d.find_leaks(docs, bench, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id): r.distance for r in found} == expected and len(found) == len(expected)
        clean = {r.doc_id for r in d.without_leaks(docs, bench, block_chars=block_chars).collect()}
        assert clean == set(range(len(texts))) - {n for n, _ in expected}


def test_short_items_stand_as_whole_words(spark):
    """The items and texts are made up."""
    items = [(1, "Who wrote it?"), (2, " art "), (3, "何年ですか"), (4, " \n\u00a0"), (5, "x" * 14)]
    texts = ["So: who\nwrote it? Nobody", "Who wrote if?", "start, artful", "start of Art.", "art", "それは何年ですかと", "x" * 15, "x" * 13 + "y", f"({'X' * 14})", " \n\u00a0"]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, d.find_leaks(docs, bench).collect()))
    assert found == [(0, 1, 0, 4, 17), (3, 2, 0, 9, 12), (4, 2, 0, 0, 3), (5, 3, 0, 3, 8), (8, 5, 0, 1, 15)]
    assert [r["doc_id"] for r in d.without_leaks(docs, bench).sort("doc_id").collect()] == [1, 2, 6, 7, 9]
    assert d.find_leaks(docs, bench.where("item_id = 4")).count() == 0
