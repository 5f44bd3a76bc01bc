"""Token ids in length-delimited binary record files with a separate offset index.

A record is its payload's length (8 bytes), the length's checksum, the payload and the
payload's checksum. A payload is the byte width of the ids and then the ids; all
integers are little-endian. Checksums are CRC-32, rotated by 15 bits and shifted
by a constant, so that data which holds checksums itself stays checkable.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpworks.llm.common import few_rows, tokenizer_file
from dumpworks.llm.tokens import encoder, ids_crc32

MASK_DELTA = 0xA282EAD8


def masked_crc32(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """``payload`` as a record."""
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc32(length)), payload, struct.pack("<I", masked_crc32(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of a record; raises ValueError if a checksum or the length is wrong."""
    if len(record) < 16 or struct.unpack("<I", record[8:12])[0] != masked_crc32(record[:8]):
        raise ValueError("the record's length is damaged")
    payload = record[12:-4]
    if len(payload) != struct.unpack("<Q", record[:8])[0] or struct.unpack("<I", record[-4:])[0] != masked_crc32(payload):
        raise ValueError("the record's payload is damaged")
    return payload


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that executors share, and the path there."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def write_token_records(
    docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", files: int | None = None
) -> DataFrame:
    """Encode all texts and write them to ``folder`` as records, in ascending order of id.

    Writes ``files`` files (one for each shuffle partition by default) and their offset
    index, the Parquet table ``folder/index``, which is returned: ``doc_id, file, position, size``
    (bytes of the record), ``start`` (ids of all records before it) and ``n_tokens``. Null texts
    count as empty, and each record ends with the end id. Rows without an id come first; rows
    that repeat an id keep no certain order. A task that runs again writes a new file, and the
    index names only those of tasks that ended well. An empty table gives an empty index.
    """
    spark, path = docs.sparkSession, tokenizer_file(tokenizer)
    kind = dict(docs.dtypes)[id_col]

    def run(batches):
        tokens, store, name = encoder(path), *file_system(folder)
        file = f"{uuid.uuid4().hex}.records"
        store.create_dir(name, recursive=True)
        position = before = 0
        with store.open_output_stream(f"{name}/{file}") as out:
            for batch in few_rows(batches):
                rows = []
                for ids in tokens.encode(batch.column(1).to_pylist()):
                    record = frame(bytes([tokens.dtype.itemsize]) + ids)
                    out.write(record)
                    rows.append((file, position, len(record), before, len(ids) // tokens.dtype.itemsize))
                    position, before = position + len(record), before + rows[-1][-1]
                if rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], ["doc_id", "file", "position", "size", "start", "n_tokens"])

    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id_col), F.col(text_col).cast("string")).repartitionByRange(files, id_col).sortWithinPartitions(id_col)
    ordered.mapInArrow(run, f"doc_id {kind}, file string, position long, size long, start long, n_tokens long").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    totals = parts.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))  # a row for each file
    bases = totals.select("file", (F.sum("total").over(Window.orderBy("first", "file")) - F.col("total")).alias("base"))
    index = parts.join(F.broadcast(bases), "file").withColumn("start", F.col("start") + F.col("base")).drop("base")
    index.select("doc_id", "file", "position", "size", "start", "n_tokens").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(rows: Iterator[tuple[str, int, int]], folder: str) -> Iterator[np.ndarray]:
    """The ids of the records at (file, position, size), in any order; checks every record."""
    store, name = file_system(folder)
    opened, source = None, None
    for file, position, size in rows:
        if file != opened:
            opened, source = file, store.open_input_file(f"{name}/{file}")
        payload = unframe(source.read_at(size, position))
        yield np.frombuffer(payload, f"<u{payload[0]}", offset=1)


def token_digests(index: DataFrame, folder: str) -> DataFrame:
    """Read every record of an index back: ``doc_id, start, n_tokens, ids_crc32``, all from the files but the id and start."""
    kind = dict(index.dtypes)["doc_id"]

    def run(batches):
        for batch in batches:
            where = zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)), strict=True)
            found = [(len(ids), ids_crc32(ids)) for ids in read_records(where, folder)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array([x[k] for x in found], pa.int64()) for k in (0, 1))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = index.select("doc_id", "start", "file", "position", "size").repartition(files, "file").sortWithinPartitions("file", "position")
    return spread.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
