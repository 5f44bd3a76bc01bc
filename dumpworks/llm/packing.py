"""Pack documents into training sequences of bounded length with little padding.

Each task reads its documents once and keeps a fixed number of open sequences. A
document goes to the sequence it fills best; if it fits in none, the fullest one is
closed. What is still open at the end of the tasks is merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpworks.llm.common import few_rows, stored, tokenizer_file
from dumpworks.llm.tokens import encoder, ids_crc32

SEQUENCE = 2048
"""Most tokens in a sequence."""

OPEN = 64
"""Open sequences of a task."""

MERGED_TASKS = 256
"""Tasks whose last open sequences are merged together."""


class Packer:
    """Places pieces by best fit in at most ``limit`` open sequences."""

    def __init__(self, first_id: int, length: int, limit: int):
        self.next_id, self.length, self.limit = first_id, length, limit
        self.open: list[tuple[int, int]] = []  # (room left, sequence), fullest first

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset there for a piece of ``size`` tokens."""
        at = bisect_left(self.open, (size, -1))
        if at < len(self.open):
            room, sequence = self.open.pop(at)
        else:
            room, sequence = self.length, self.next_id
            self.next_id += 1
        if room > size:
            if len(self.open) >= self.limit:
                self.open.pop(0)
            insort(self.open, (room - size, sequence))
        return sequence, self.length - room


_FIELDS = {
    "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.binary(), "task": pa.int64(), "left_open": pa.bool_(),
}
_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary, task long, left_open boolean"


def _first_pass(path: str, length: int, limit: int):
    def run(batches):
        tokens, task = encoder(path), TaskContext.get().partitionId()
        width = tokens.dtype.itemsize
        packer = Packer(task << 36, length, limit)
        held: dict[int, list[tuple]] = {}  # pieces of open sequences

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *map(pa.array, columns[1:], _FIELDS.values())], ["doc_id", *_FIELDS])

        kind = None
        for batch in few_rows(batches):
            kind, out = batch.column(0).type, []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.encode(batch.column(1).to_pylist()), strict=True):
                total = len(ids) // width
                for start in range(0, total, length):
                    own = ids[start * width : (start + length) * width]
                    size = len(own) // width
                    sequence, offset = packer.place(size)
                    held.setdefault(sequence, []).append((doc_id, start, size, ids_crc32(np.frombuffer(own, tokens.dtype)), total, sequence, offset, own, task))
            still = {sequence for _, sequence in packer.open}
            for sequence in [s for s in held if s not in still]:
                out += [(*row, False) for row in held.pop(sequence)]
            if out:
                yield table(out)
        if held:
            yield table([(*row, True) for rows in held.values() for row in rows])

    return run


def _merged(length: int):
    """Pack the pieces of sequences left open anew, largest first."""

    def run(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        packer = Packer((1 << 62) + (key[0].as_py() << 36), length, table.num_rows)
        table = table.sort_by([("length", "descending"), ("task", "ascending"), ("sequence_id", "ascending"), ("offset", "ascending")])
        placed = [packer.place(size) for size in table.column("length").to_pylist()]
        for k, name in enumerate(("sequence_id", "offset")):
            table = table.set_column(table.column_names.index(name), name, pa.array([x[k] for x in placed], pa.int64()))
        return table

    return run


def pack(
    docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE, open_sequences: int = OPEN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts and pack them into sequences of at most ``length`` tokens.

    Returns one row for each piece of a document: ``doc_id, start`` (its document's
    tokens before it), ``length, ids_crc32, doc_tokens, sequence_id, offset`` (in the sequence) and
    ``ids`` (little-endian, 2 bytes each, or 4 for vocabularies over 65,536). Only documents longer
    than a sequence are cut. Null texts count as empty: they consist of the end id alone.
    Repeated rows and rows without an id are packed like any other; no rows give no pieces.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    pieces = stored(rows.mapInArrow(_first_pass(tokenizer_file(tokenizer), length, open_sequences), f"doc_id {kind}, {_SCHEMA}"), "pieces")
    rest = pieces.where("left_open").groupBy(F.floor(F.col("task") / MERGED_TASKS).alias("tasks"))
    merged = rest.applyInArrow(_merged(length), pieces.schema)
    return pieces.where("not left_open").unionByName(merged).drop("task", "left_open")
