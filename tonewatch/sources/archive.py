"""Restoring raw files that are kept as rows of a table."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tonewatch.sources.storage import make_folder

MAX_CHUNK_BYTES = 32 * 2**20


def unpack_files(
    archive: DataFrame,
    folder: str,
    has_header: bool = False,
    piece_bytes: int = MAX_CHUNK_BYTES,
) -> int:
    """Have tasks write the CSV in each row's `file_bytes` to the folder; count the rows.

    Files are named `<file_id>-<piece>.csv`, since stored names may repeat or point outside the
    folder. A single task has to read a CSV file whose fields may span lines, so a large one is
    cut into pieces between records. A piece is written under a hidden name and then renamed: a
    retried task does no harm, and a stream that watches the folder never sees half a file.
    """
    uri = make_folder(archive.sparkSession, folder).replace("s3a://", "s3://", 1)

    def record_end(content: bytes, start: int, at_least: int) -> int:
        """The first line end from `at_least` on with an even number of quotes since `start`."""
        end = at_least
        quotes = content.count(b'"', start, at_least)
        while line_end := content.find(b"\n", end) + 1:
            end, quotes = line_end, quotes + content.count(b'"', end, line_end)
            if quotes % 2 == 0:
                return end
        return len(content)

    def pieces(content: bytes) -> Iterator[bytes]:
        header = content[: record_end(content, 0, 0)] if has_header else b""
        end = record_end(content, 0, piece_bytes)
        yield content[:end]
        while (start := end) < len(content):
            end = record_end(content, start, start + piece_bytes)
            yield header + content[start:end]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["file_bytes"]
            ):
                for number, piece in enumerate(pieces(content.as_py())):
                    hidden = f"{root}/.{uuid.uuid4().hex}"
                    with file_system.open_output_stream(hidden) as stream:
                        stream.write(piece)
                    file_system.move(hidden, f"{root}/{file_id}-{number}.csv")
            yield pa.record_batch({"files": [batch.num_rows]})

    files = archive.select(col("file_id").cast("bigint"), "file_bytes")
    return files.mapInArrow(write, "files bigint").agg(F.sum("files")).first()[0] or 0
