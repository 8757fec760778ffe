"""Line-level deduplication of boilerplate shared by many documents, such as menus, notices and licence text.

Lines are shuffled as 128-bit hashes. Each text is shuffled once, to join it with the line positions to drop.
Only built-in Spark functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.skew import with_group_summary
from polewright.relational.joins import lookup
from polewright.runtime.scratch import materialize


def line_key(line: Column) -> Column:
    """Normalize a line by trimming ASCII whitespace and lowercasing ASCII letters."""
    trimmed = F.btrim(line, F.lit(string.whitespace))
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    return F.when(F.octet_length(line) == F.length(line), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    )


def dedup_lines(
    documents: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    A line is common if its key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. All its occurrences are kept in the document with the largest id and removed from the others.

    A null or empty text counts as one empty line and is returned empty. A text whose lines are all removed is also
    returned empty. Duplicate rows count as one document and get the same result. Rows with a null id are not counted
    and keep all their lines. Other columns pass through; existing ``n_lines`` or ``n_dropped`` columns are replaced.
    Texts and lines are never truncated, and empty input returns no rows.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = documents.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.posexplode(lines).alias("position", "line")
    )
    keys = keys.where(F.length(F.btrim("line", F.lit(string.whitespace))) >= min_length)
    keys = keys.select(
        "doc_id", "position", F.unhex(F.md5(line_key(F.col("line")))).alias("hash")
    )
    postings = materialize(
        keys.groupBy("hash", "doc_id").agg(F.collect_set("position").alias("positions"))
    )

    aggs = {"documents": F.count("*"), "keeper": F.max("doc_id")}
    common_lines = with_group_summary(
        postings,
        "hash",
        aggs,
        salt_by="doc_id",
        keep=F.col("documents") >= min_documents,
    )
    duplicates = common_lines.where(F.col("doc_id") != F.col("keeper"))
    dropped_positions = duplicates.groupBy("doc_id").agg(
        F.flatten(F.collect_list("positions")).alias("lost")
    )

    # Pack each input row into a struct so its column names cannot collide with the temporary columns.
    df = lookup(
        documents.select("doc_id", F.struct("*").alias("row")),
        dropped_positions,
        ["doc_id"],
    )
    df = df.withColumn("text", F.coalesce("row.text", F.lit(""))).withColumn(
        "lines", lines
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "lost"
    )
    deduped_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    output_row = (
        F.col("row")
        .withField(
            "text",
            F.when(F.col("lost").isNull(), F.col("text")).otherwise(deduped_text),
        )
        .withField("n_lines", F.size("lines").cast("bigint"))
        .withField("n_dropped", F.zeroifnull(F.array_size("lost")).cast("bigint"))
    )
    return df.select(output_row.alias("row")).select("row.*")
