"""Token ids in length-delimited binary record files with an offset index.

A record file is a run of frames, each holding one document:

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    bytes   payload: int64 doc_id, uint8 bytes per id, the ids
    uint32  masked CRC-32 of the payload

All numbers are little-endian.  A checksum is masked (rotated by 15 bits, then a
constant is added) so that it stays useful where payloads hold checksums
themselves.  Files are numbered in ascending order of doc_id.  The index beside
them, a Parquet table, holds each record's file and offset, so that readers can
visit records in any order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.encoding import encoder, slices
from pitchside.session import materialize, ship_python_code

MASK_DELTA = 0xA282EAD8
#: Stands for a null doc_id in a file.
NO_ID = -(1 << 63)
INDEX = "file int, position long, size long, doc_id long, n_tokens long"
RECORD = "file int, position long, doc_id long, n_tokens long, start long, ids binary"
READ_BYTES = 8 << 20


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload, or None at the end; fails where a checksum doesn't fit."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    body = stream.read(size + 4)
    if len(body) < size + 4 or struct.unpack("<I", body[size:])[0] != masked_crc(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def unpack(payload: bytes) -> tuple[int | None, bytes]:
    """doc_id and its ids, four bytes each."""
    doc_id, width = struct.unpack_from("<qB", payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=9).astype("<u4").tobytes()
    return None if doc_id == NO_ID else doc_id, ids


def _store(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _file(folder: str, number: int) -> str:
    return f"{folder}/part-{number:06d}.records"


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode the whole ``text`` of each row of ``docs``, append ``end_id`` and
    write the records to the new folder ``folder``; returns the index.

    A null text is an empty one and gives the end id alone.  Rows with a null
    doc_id come first.  Repeated rows give repeated records.  Without rows there
    are no files, only an empty index.  Other columns are ignored.  A task writes
    its file under a name of its own and renames it when complete, so that a
    repeated task leaves one whole file.
    """
    ship_python_code()

    def write(batches):
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        encode, position, sink = encoder(tokenizer), 0, None
        end = np.array([end_id], encode.dtype).tobytes()
        store, root = _store(folder)
        for batch in (x for whole in batches for x in slices(whole, "text", 4_000_000)):
            if sink is None:
                sink = store.open_output_stream(f"{root}/.writing-{part}-{attempt}")
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.encode(batch["text"])):
                ids += end
                record = frame(struct.pack("<qB", NO_ID if doc_id is None else doc_id, encode.dtype.itemsize) + ids)
                sink.write(record)
                rows.append((part, position, len(record), doc_id, len(ids) // encode.dtype.itemsize))
                position += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 4))],
                names=["file", "position", "size", "doc_id", "n_tokens"])
        if sink is not None:
            sink.close()
            store.move(f"{root}/.writing-{part}-{attempt}", _file(root, part))

    store, root = _store(folder)
    store.create_dir(root)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a folder, one task per file, checksums verified.

    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` counts the ids of all
    records before it.  Fails if a file is missing or holds other records than the
    index says.
    """
    ship_python_code()

    def read(batches):
        store, root = _store(folder)
        for number, records, tokens, start in (x.values() for batch in batches for x in batch.to_pylist()):
            path, found, end = _file(root, number), 0, start + tokens
            with store.open_input_stream(path, buffer_size=1 << 20) as stream:
                rows, position, held = [], 0, 0
                while (payload := read_frame(stream)) is not None:
                    doc_id, ids = unpack(payload)
                    rows.append((number, position, doc_id, len(ids) // 4, start, ids))
                    position, start, held, found = position + len(payload) + 16, start + len(ids) // 4, held + len(ids), found + 1
                    if held > READ_BYTES:
                        yield _records(rows)
                        rows, held = [], 0
                if rows:
                    yield _records(rows)
            if (found, start) != (records, end):
                raise ValueError(f"damaged: {path} holds {found} records of {records}")

    files = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.count("*").alias("records"), F.sum("n_tokens").alias("tokens"))
    # One row per file, so this window stays small.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = materialize(files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "record-files")
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(read, RECORD)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), *[pa.int64()] * 4, pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
        names=["file", "position", "doc_id", "n_tokens", "start", "ids"])


def record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per record: doc_id, ``start`` (ids of all records before it), ``n_tokens``
    and the CRC-32 of its ids as unsigned 32-bit integers."""
    return read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
