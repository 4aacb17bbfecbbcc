"""Best-fit-decreasing packing of token ids into binary matrices for a training loader.

Documents longer than a sequence are split without loss. Each task gathers
pieces up to a fixed number of tokens, sorts them by falling length and puts
each into the fullest sequence that still has room, found with a segment tree
over free capacities. The rows come out as the loader reads them: a padded row
of ids, cumulative segment lengths and positions that restart at every segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starmart.llm.tokens import ID_TYPE, encode_all

#: Tokens in a row of the id matrix.
ROW_TOKENS = 2048

#: Positions within a segment are unsigned 16-bit little-endian integers, enough for rows of 65,536 tokens.
POSITION_TYPE = np.dtype("<u2")

#: A task packs its pieces in groups of this many tokens: about 1,000 rows, enough for almost no padding.
GROUP_TOKENS = 2_000_000

_SCHEMA = (
    "sequence_id long, input_ids binary, cu_seqlens array<int>, position_ids binary, n_tokens int, "
    "doc_ids array<{id}>, doc_starts array<long>"
)


class CapacityTree:
    """Open sequences by free capacity; finds the smallest capacity that still fits a length."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, capacity: int, row: int) -> None:
        self.open[capacity].append(row)
        self._change(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (capacity, row) of the fullest open row with room for ``needed``."""
        node = needed + self.leaves
        if not self.counts[node]:
            # Climb to the first right-hand neighbour that has an open row, then go down leftmost.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` grouped into rows of at most ``capacity``, by best fit decreasing."""
    tree, rows = CapacityTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i]) if lengths[i] < capacity else None
        room, row = found if found else (capacity, len(rows))
        if not found:
            rows.append([])
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], row)
    return rows


def pack(docs: DataFrame, length: int = ROW_TOKENS, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``doc_id, text`` into rows of ``length`` tokens; one output row per sequence.

    ``input_ids`` holds ``length`` ids (unsigned 32-bit, little-endian, zero
    padding at the end) and ``position_ids`` as many positions (unsigned 16-bit)
    that restart at 0 with each segment. ``cu_seqlens`` are the segment borders from 0 to
    ``n_tokens``. Segment ``i`` holds the ids of document ``doc_ids[i]`` from
    its token ``doc_starts[i]`` on.

    A NULL or empty text has the end token alone. Repeated rows and rows
    without an id are packed like any other. An empty table gives no rows.
    Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda it: _pack(it, length, tokenizer_dir), _SCHEMA.format(id=id_type))


def _pack(batches: Iterator[pa.RecordBatch], length: int, tokenizer_dir: str | None) -> Iterator[pa.RecordBatch]:
    context = TaskContext.get()
    next_id = (context.partitionId() if context else 0) << 40  # ids are unique without a shuffle
    pieces: list[tuple] = []
    held, kind = 0, pa.int64()
    for batch in batches:
        kind = batch.column(0).type
        texts = (v.as_py() for v in batch.column(1))
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode_all(texts, tokenizer_dir), strict=True):
            for start in range(0, len(ids), length):
                pieces.append((doc_id, start, ids[start : start + length]))
                held += len(pieces[-1][2])
                if held >= GROUP_TOKENS:
                    yield from _rows(pieces, length, next_id, kind)
                    next_id += len(pieces)
                    pieces, held = [], 0
    if pieces:
        yield from _rows(pieces, length, next_id, kind)


def _rows(pieces: list[tuple], length: int, first_id: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    rows, counted = best_fit([len(ids) for _, _, ids in pieces], length), np.arange(length, dtype=POSITION_TYPE)
    for at in range(0, len(rows), 256):
        columns: list[list] = [[] for _ in range(7)]
        for number, row in enumerate(rows[at : at + 256], first_id + at):
            segments = [pieces[i] for i in row]
            sizes = [len(ids) for _, _, ids in segments]
            matrix_row, positions = np.zeros(length, ID_TYPE), np.zeros(length, POSITION_TYPE)
            borders = [0, *np.cumsum(sizes).tolist()]
            for (_, _, ids), begin, end in zip(segments, borders, borders[1:], strict=False):
                matrix_row[begin:end] = ids
                positions[begin:end] = counted[: end - begin]
            values = (number, matrix_row.tobytes(), borders, positions.tobytes(), borders[-1], [s[0] for s in segments], [s[1] for s in segments])
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.int32(), pa.list_(kind), pa.list_(pa.int64())]
        names = ["sequence_id", "input_ids", "cu_seqlens", "position_ids", "n_tokens", "doc_ids", "doc_starts"]
        yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names)
