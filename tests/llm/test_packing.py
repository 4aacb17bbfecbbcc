import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import bfd_pack, concat_pack
from starmart.llm.tokens import END_ID, encode_all
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_ids_equal_those_of_the_tokenizer_file(spark, odd, tokenizer):
    texts = [r[0] for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    texts += [*ODD_TEXTS, " lead", "trail ", "two  spaces", "a <|endoftext|> b", "it's we'll\n\nnew", " \n x", "a  b", "1 22 333"]
    for text, ids in zip(texts, encode_all(texts), strict=True):
        assert ids.tolist() == expected(tokenizer, text)


def test_pieces_make_up_every_document_and_fill_every_sequence(spark, odd_docs, tokenizer):
    pieces = concat_pack.pack(odd_docs, length=64).collect()
    by_sequence, by_document = {}, {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        by_document.setdefault(p["doc_id"], []).append(p)
        assert zlib.crc32(p["ids"]) == p["ids_crc32"]
        assert len(p["ids"]) == 4 * p["length"]
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence, spans in by_sequence.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 64 or sequence == len(by_sequence) - 1
    for doc_id in (3, 7, 8, 13):  # ids that occur once
        own = sorted(by_document[doc_id], key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == expected(tokenizer, ODD_TEXTS[doc_id])
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    texts = [r["text"] for r in odd_docs.select("text").collect()]
    assert sum(p["length"] for p in pieces) == sum(len(expected(tokenizer, t)) for t in texts)


def test_best_fit_decreasing_against_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(20):
        lengths = rng.integers(1, 65, 200).tolist()
        rows, room = [], []
        for length in sorted(lengths, reverse=True):
            fits = [(r, i) for i, r in enumerate(room) if r >= length]
            if fits:
                i = min(fits)[1]
                room[i] -= length
                rows[i].append(length)
            else:
                room.append(64 - length)
                rows.append([length])
        packed = bfd_pack.best_fit(lengths, 64)
        assert sorted(i for row in packed for i in row) == list(range(200))
        assert all(sum(lengths[i] for i in row) <= 64 for row in packed)
        assert len(packed) == len(rows)
        assert sorted(sum(lengths[i] for i in row) for row in packed) == sorted(map(sum, rows))


def test_matrix_rows_round_trip(spark, odd_docs, tokenizer):
    documents = {}
    for row in bfd_pack.pack(odd_docs, length=128).collect():
        ids, positions = np.frombuffer(row["input_ids"], "<u4"), np.frombuffer(row["position_ids"], "<u2")
        borders = row["cu_seqlens"]
        assert len(ids) == len(positions) == 128 and borders[0] == 0 and borders[-1] == row["n_tokens"]
        assert not ids[row["n_tokens"] :].any()
        for doc_id, start, a, b in zip(row["doc_ids"], row["doc_starts"], borders, borders[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            documents.setdefault(doc_id, []).append((start, ids[a:b].tolist()))
    for doc_id in (3, 7, 8, 13):
        assert [i for _, part in sorted(documents[doc_id]) for i in part] == expected(tokenizer, ODD_TEXTS[doc_id])
    assert len(documents[0]) == 2 and len(documents[4]) == 3  # repeated rows stay


def test_empty_tables_pack_to_nothing(no_docs):
    assert concat_pack.pack(no_docs).count() == 0
    assert bfd_pack.pack(no_docs).count() == 0
