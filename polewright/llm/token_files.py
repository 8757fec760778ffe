"""Write flat token files, and count the tokens per document in files that have no index.

A token file contains only fixed-width ids, with an end-of-document id after each document. Spark reads the files
in splits, whose blocks are scanned in parallel for that id's bytes. A block's offset in its file is unknown at that
point, so two prefix scans combine the results. The first sums sizes into offsets, which are used to keep only matches
aligned to an id and to reassemble ids that span a block boundary. The second carries the last separator position and
the document count forward. Only positions are shuffled, never tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from polewright.llm.raw_files import (
    BYTE_ORDER_MARK,
    list_files,
    read_delimited_chunks,
    iter_split_contents,
    write_parts,
)
from polewright.llm.tokens import Encoding
from polewright.relational.joins import union_by_name, lookup
from polewright.runtime.scratch import materialize, get_shared_folder
from polewright.runtime.session import records_to_dataframe

# A block of length ``bytes`` at offset ``first`` in its ``split``. All offsets are relative to the split's start.
_BLOCK_SCHEMA = "split bigint, first bigint, bytes bigint, finds array<bigint>, edges array<struct<place: bigint, value: int>>"


def write_token_files(
    documents: DataFrame, encoding: Encoding, path: str, dtype: str = "<u2"
) -> DataFrame:
    """Write one file per partition of ``documents``, in row order, to a directory that must not exist yet.

    Every row is written in full, including duplicates; null or empty text produces only the end id. The encoding must
    never emit its end id within a text, or readers will treat that text as two documents.

    The files store no document ids, so the result maps each ``doc_id`` to its ``shard`` and ``position``. This rereads
    the ids, so ``documents`` must be a scan or a checkpoint, whose row order is deterministic.
    """
    get_shared_folder(documents.sparkSession)
    position = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    doc_index = documents.select(
        "doc_id", F.spark_partition_id().alias("shard"), position.alias("position")
    )
    # A small table's splits depend on the number of executors, so plan both scans at the same time.
    doc_index = doc_index.checkpoint(eager=False)
    token_ids = documents.select(encoding.token_bytes("text", dtype).alias("ids"))
    write_parts(token_ids, np.array(encoding.end_id, dtype).tobytes(), path)
    return doc_index


def count_tokens(
    spark: SparkSession, path: str, end_id: int, *, dtype: str = "<u2"
) -> DataFrame:
    """Count the tokens per document in the files at or under ``path``, on any file system that Spark can read.

    ``position`` is the document's 0-based index in its ``file``, ``start`` is the number of ids before the
    document, and ``n_tokens`` excludes the end id, so two consecutive end ids delimit a document of 0 tokens.
    Ids after a file's last end id form a document with ``terminated`` false. An empty file or directory has no
    documents, and a file whose size is not a multiple of the id width raises an error.

    Files are split by ``spark.sql.files.maxPartitionBytes``. A task holds one Arrow batch at a time, or at most one
    document if that is larger.
    """
    separator = np.array(end_id, dtype).tobytes()
    files = materialize(_files(spark, path, len(separator)))
    blocks = materialize(
        _with_split_offsets(
            materialize(_search(spark, path, separator)), files, separator
        )
    )
    document_ends = _prefix_scan(
        materialize(_find_document_ends(blocks, files, separator)), files
    )

    exploded_ends = document_ends.select(
        "*", F.posexplode("ends").alias("index", "end")
    )
    start = F.coalesce(F.get("ends", F.col("index") - 1), "previous_end", F.lit(-1)) + 1
    return exploded_ends.where(start < F.col("tokens")).select(
        "file",
        (F.col("documents_before") + F.col("index")).alias("position"),
        start.alias("start"),
        (F.col("end") - start).alias("n_tokens"),
        (F.col("end") < F.col("tokens")).alias("terminated"),
    )


def document_token_counts(
    doc_index: DataFrame, path: str, end_id: int, *, dtype: str = "<u2"
) -> DataFrame:
    """Return the ``doc_id``, ``n_tokens`` and file location of each row returned by ``write_token_files``.

    Null or empty text has 0 tokens, null ids are preserved, duplicates are counted separately and empty input gives
    an empty result. Raises an error if the files contain more or fewer documents than ``doc_index`` lists.
    """
    counts = count_tokens(doc_index.sparkSession, path, end_id, dtype=dtype)
    counts = counts.withColumn(
        "shard", F.regexp_extract("file", r"/part-(\d+)-[^/]*$", 1).try_cast("int")
    )
    joined = counts.join(
        doc_index.withColumn("named", F.lit(True)), ["shard", "position"], "full"
    )
    n_tokens = F.coalesce(
        F.when(F.col("named"), F.col("n_tokens")),
        F.raise_error("The files and documents differ"),
    )
    return joined.select(
        "doc_id", n_tokens.alias("n_tokens"), "shard", "position", "start"
    )


def _files(spark: SparkSession, path: str, width: int) -> DataFrame:
    truncation_error = F.raise_error(
        F.concat("file", F.lit(f" does not hold whole ids of {width} bytes"))
    )
    num_tokens = F.when(
        F.col("size") % width == 0, F.expr(f"size DIV {width}")
    ).otherwise(truncation_error)
    return list_files(spark, path).withColumns(
        {"file_id": F.xxhash64("file"), "tokens": num_tokens}
    )


def _scan_block(content: np.ndarray, separator: bytes, split: int, offset: int) -> dict:
    """Return a block record with the offsets of separator matches and the bytes of ids that may span a boundary."""
    overlap = len(separator) - 1
    matches = np.flatnonzero(content[: max(0, len(content) - overlap)] == separator[0])
    for byte_index in range(1, len(separator)):
        matches = matches[content[matches + byte_index] == separator[byte_index]]
    boundary_indices = {
        *range(len(content))[:overlap],
        *range(len(content))[::-1][:overlap],
    }
    boundary_bytes = [
        (offset + index, int(content[index])) for index in boundary_indices
    ]
    return {
        "split": split,
        "first": offset,
        "bytes": len(content),
        "finds": offset + matches,
        "edges": boundary_bytes,
    }


def _search(spark: SparkSession, path: str, separator: bytes) -> DataFrame:
    schema = StructType.fromDDL(f"file_id bigint, {_BLOCK_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)
    # Splitting on any separator byte bounds chunk size by document size. High bytes are rarer, so they give fewer rows.
    delimiter = max(separator)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, blocks in iter_split_contents(batches, delimiter):
            offset = 0
            for content in blocks:
                block = _scan_block(content, separator, split.start, offset)
                yield pa.RecordBatch.from_pylist(
                    [{"file_id": split.file, **block}], arrow_schema
                )
                offset += len(content)

    # Hash the path, since repeating it on every row could take more space than the chunks themselves.
    return (
        read_delimited_chunks(spark, path, delimiter)
        .withColumn("file", F.xxhash64("file"))
        .mapInArrow(scan_batches, schema)
    )


def _with_split_offsets(
    blocks: DataFrame, files: DataFrame, separator: bytes
) -> DataFrame:
    """Add the file ``offset`` of each block's split. A stripped byte order mark is restored as its own block."""
    bytes_read = blocks.groupBy("file_id").agg(F.sum("bytes").alias("read"))
    missing_bytes = F.col("size") - F.zeroifnull("read")
    size_mismatch_error = F.raise_error(
        F.concat("file", F.lit(" is compressed, or changed while it was read"))
    )
    has_bom = F.when(
        missing_bytes.between(-1, len(BYTE_ORDER_MARK)), missing_bytes > 0
    ).otherwise(size_mismatch_error)
    bom_files = (
        files.join(bytes_read, "file_id", "left").where(has_bom).select("file_id")
    )
    bom_block = records_to_dataframe(
        files.sparkSession,
        [_scan_block(np.frombuffer(BYTE_ORDER_MARK, np.uint8), separator, -1, 0)],
        _BLOCK_SCHEMA,
    )
    blocks = union_by_name(blocks, lookup(bom_files, bom_block, []))

    splits = blocks.groupBy("file_id", "split").agg(F.sum("bytes").alias("bytes"))
    offset = F.zeroifnull(
        F.sum("bytes").over(_preceding_rows_window("file_id", by="split"))
    )
    return blocks.join(
        splits.select("file_id", "split", offset.alias("offset")), ["file_id", "split"]
    )


def _find_document_ends(
    blocks: DataFrame, files: DataFrame, separator: bytes
) -> DataFrame:
    """Return runs of ``ends`` as token offsets: a block's separators, one spanning blocks, or the end of a file."""
    width = len(separator)
    aligned = F.expr(
        f"transform(filter(finds, at -> (offset + at) % {width} = 0), at -> (offset + at) DIV {width})"
    )
    block_ends = blocks.select("file_id", "split", aligned.alias("ends")).where(
        F.size("ends") > 0
    )

    boundary_bytes = blocks.select(
        "file_id",
        "split",
        "offset",
        F.expr("offset + first AS block"),
        F.inline("edges"),
    )
    expected = F.lit(list(separator))[F.expr(f"int((offset + place) % {width})")]
    ids = boundary_bytes.where(F.col("value") == expected).groupBy(
        "file_id", F.expr(f"(offset + place) DIV {width} AS id")
    )
    ids = ids.agg(
        F.max("split").alias("split"),
        F.expr(f"count(*) = {width} AND min(block) < max(block) AS mended"),
    )
    boundary_ends = ids.where("mended").select(
        "file_id", "split", F.array("id").alias("ends")
    )

    return union_by_name(
        block_ends,
        boundary_ends,
        files.selectExpr("file_id", "size AS split", "array(tokens) AS ends"),
    )


def _prefix_scan(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return each run with its file, the number of preceding documents in that file, and the previous document end.

    The scan runs within each split and then over the per-split totals, so no single task processes a whole large file.
    """
    runs = runs.withColumns(
        {"documents": F.size("ends"), "last": F.element_at("ends", -1)}
    )
    doc_count = F.sum("documents")
    last_end = F.max("last")
    file_window = _preceding_rows_window("file_id", by="split")
    split_window = _preceding_rows_window("file_id", "split", by="last")

    splits = runs.groupBy("file_id", "split").agg(
        doc_count.alias("documents"), last_end.alias("last")
    )
    prefix_cols = doc_count.over(file_window).alias("carried_count"), last_end.over(
        file_window
    ).alias("carried_last")
    splits = splits.select("file_id", "split", *prefix_cols).join(files, "file_id")
    return runs.join(splits, ["file_id", "split"]).select(
        "file",
        "tokens",
        "ends",
        (
            F.zeroifnull(doc_count.over(split_window)) + F.zeroifnull("carried_count")
        ).alias("documents_before"),
        F.coalesce(last_end.over(split_window), "carried_last").alias("previous_end"),
    )


def _preceding_rows_window(*partition_cols: str, by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
