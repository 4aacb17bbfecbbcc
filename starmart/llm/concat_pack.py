"""Concatenate-and-cut packing: all documents form one token stream that fixed windows cut.

The first pass tokenizes each document once and counts the tokens of every
partition. Prefix sums over these totals give each partition its place in the
global stream. The second pass cuts each document where windows begin. Nothing
is shuffled but one total per partition, so hot sources and long documents
cost no more than their tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.common import persisted
from starmart.llm.tokens import ID_TYPE, encode_all

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048

#: A document's ids are stored in blocks of at most this many tokens.
BLOCK_TOKENS = 1 << 20

_BLOCKS = "doc_id {id}, start long, length long, doc_tokens long, partition int, partition_start long, ids binary"
_PIECES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, length: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of ``length`` tokens; one row per piece.

    Each piece has its document's id, where it starts there, its length and
    ids, and its place: ``sequence_id`` and the ``offset`` in that sequence.
    Every sequence but the last is full. A document that crosses a window is
    cut there; the piece with ``start + length < doc_tokens`` marks the boundary.

    A NULL or empty text has the end token alone. Repeated rows and rows
    without an id are packed like any other; equal ids stay separate
    documents. An empty table gives no pieces. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = persisted(
        docs.select("doc_id", "text").mapInArrow(lambda it: _tokenize(it, tokenizer_dir), _BLOCKS.format(id=id_type)),
        "token-blocks",
    )
    totals = blocks.groupBy("partition").agg(F.sum("length").alias("tokens"))
    # One row per task of the first pass: small however many documents there are.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("partition", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("stream_start"))
    placed = blocks.join(F.broadcast(offsets), "partition").select(
        "doc_id", "start", "doc_tokens", "ids", (F.col("stream_start") + F.col("partition_start")).alias("position")
    )
    return placed.mapInArrow(lambda it: _cut(it, length), _PIECES.format(id=id_type))


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer_dir: str | None) -> Iterator[pa.RecordBatch]:
    context = TaskContext.get()
    partition, so_far = context.partitionId() if context else 0, 0
    for batch in batches:
        ids_column = batch.column(0)
        rows: list[tuple] = []
        held = 0
        for i, ids in enumerate(encode_all((v.as_py() for v in batch.column(1)), tokenizer_dir)):
            for start in range(0, len(ids), BLOCK_TOKENS):
                block = ids[start : start + BLOCK_TOKENS]
                rows.append((i, start, len(block), len(ids), partition, so_far, block.tobytes()))
                so_far += len(block)
                held += len(block)
            if held >= BLOCK_TOKENS:
                yield _batch(ids_column, rows, _BLOCK_FIELDS)
                rows, held = [], 0
        if rows:
            yield _batch(ids_column, rows, _BLOCK_FIELDS)


_BLOCK_FIELDS = [
    ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("partition", pa.int32()), ("partition_start", pa.int64()), ("ids", pa.binary()),
]
_PIECE_FIELDS = [
    ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
]


def _batch(ids_column: pa.Array, rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    """A record batch of ``rows``, whose first value is the row of the document's id in ``ids_column``."""
    indices, *columns = zip(*rows, strict=True)
    arrays = [pa.array(c, type=kind) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays([ids_column.take(pa.array(indices)), *arrays], ["doc_id", *[n for n, _ in fields]])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for i in range(batch.num_rows):
            start, doc_tokens, content, position = (batch.column(k)[i].as_py() for k in range(1, 5))
            ids = np.frombuffer(content, dtype=ID_TYPE)
            at = 0
            while at < len(ids):
                sequence, offset = divmod(position + at, length)
                piece = ids[at : at + length - offset].tobytes()
                size = len(piece) // ID_TYPE.itemsize
                rows.append((i, start + at, size, zlib.crc32(piece), doc_tokens, sequence, offset, piece))
                at += size
        if rows:
            yield _batch(batch.column(0), rows, _PIECE_FIELDS)
