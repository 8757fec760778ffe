"""Read and write binary files of any size using Spark's configured file systems and credentials.

Spark's text source preserves raw bytes and accepts any byte as the row delimiter. This allows writing a file
from parts, and reading one in bounded chunks by reinserting the delimiter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.llm.batches import flatten_bytes
from polewright.llm.ngrams import run_starts

# The text source drops these bytes from the start of a file.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_PASSTHROUGH = "org.apache.hadoop.io.compress.PassthroughCodec"


class FileSplit(NamedTuple):
    """The part of a file read by one task. Ordered by ``start``, a file's splits cover each byte exactly once."""

    file: str | int
    size: int
    start: int


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Recursively list the ``file`` and ``size`` of each file at or under ``path``, skipping hidden and empty files."""
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files = files.select(
        F.col("_metadata.file_path").alias("file"), F.col("length").alias("size")
    )
    return files.where(F.col("size") > 0)


def write_parts(parts: DataFrame, terminator: bytes, path: str) -> None:
    """Concatenate the single binary column of ``parts`` into one file per partition. Values must end with ``terminator``."""
    part = F.col(parts.columns[0])
    bodies = parts.select(
        part.substr(F.lit(1), F.length(part) - len(terminator)).cast("string")
    )
    bodies.write.options(
        **_delimiter_options(terminator), compression="none", maxRecordsPerFile=0
    ).text(path)


def read_delimited_chunks(
    spark: SparkSession, path: str, delimiter: int, pattern: str = "*"
) -> DataFrame:
    """Read files as chunks split on the ``delimiter`` byte, for ``iter_split_contents`` to reassemble within a task.

    Spark splits large files by ``spark.sql.files.maxPartitionBytes``, but never splits files named ``*.gz``.
    """
    options = {
        **_delimiter_options(bytes([delimiter])),
        **_gzip_passthrough_options(spark),
        "recursiveFileLookup": True,
        "pathGlobFilter": pattern,
    }
    split_columns = (
        f"_metadata.file_{name}" for name in ("path", "size", "block_start")
    )
    chunks = spark.read.load(path, "text", **options).select(
        *split_columns, F.col("value").cast("binary")
    )
    return chunks.toDF(*FileSplit._fields, "piece")


def iter_split_contents(
    batches: Iterator[pa.RecordBatch], delimiter: int
) -> Iterator[tuple[FileSplit, Iterator[np.ndarray]]]:
    """Yield each file split in batches from ``read_delimited_chunks``, along with its bytes in bounded blocks.

    Every block ends with ``delimiter``, so a file without a trailing delimiter gains one extra byte. Use the file
    size to detect this.
    """

    def iter_blocks() -> Iterator[tuple[FileSplit, np.ndarray]]:
        for batch in batches:
            file_ids = batch["file"].dictionary_encode().indices.to_numpy()
            starts = batch["start"].to_numpy()
            for start_row, stop_row in pairwise(
                [*run_starts(file_ids, starts).tolist(), len(batch)]
            ):
                chunks = batch["piece"][start_row:stop_row]
                terminated = pc.binary_join_element_wise(
                    chunks, *pa.array([b"", bytes([delimiter])], chunks.type)
                )
                yield FileSplit(
                    *(batch[name][start_row].as_py() for name in FileSplit._fields)
                ), flatten_bytes(terminated)[0]

    for split, split_blocks in groupby(iter_blocks(), itemgetter(0)):
        yield split, map(itemgetter(1), split_blocks)


def _delimiter_options(delimiter: bytes) -> dict[str, str]:
    return {"encoding": "ISO-8859-1", "lineSep": delimiter.decode("latin-1")}


def _gzip_passthrough_options(spark: SparkSession) -> dict[str, str]:
    """Return Hadoop options for reading ``*.gz`` files without decompression. The extension key varies between builds."""
    return {
        "io.compression.codecs": _PASSTHROUGH,
        getattr(spark._jvm, _PASSTHROUGH).OPT_EXTENSION: ".gz",
    }
