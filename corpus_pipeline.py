"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is checkpointed
as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor only reruns its in-flight tasks.
All stages except the last return only the ``documents`` columns. Empty input produces empty output.
Long texts are processed without truncation; only the last stage splits them into sequence-length chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.llm.batches import configure_arrow_batch_size
from polewright.llm.decontamination import drop_contaminated
from polewright.llm.line_dedup import dedup_lines
from polewright.llm.near_dedup import drop_near_duplicates
from polewright.llm.queries import build_packing_plan, fit_toxicity_model
from polewright.llm.tables import read_table
from polewright.llm.toxicity import drop_toxic
from polewright.runtime.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs.select(*COLUMNS), fit_toxicity_model(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in three or more documents and recompute ``n_chars`` for modified texts.

    All rows are kept, even if left empty. Rows with no removed lines are unchanged, but null text becomes empty.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return (
        dedup_lines(docs.select(*COLUMNS))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Null and empty texts form one cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into 4,096-token sequences. Null or empty text contributes only its EOS token."""
    configure_arrow_batch_size(spark)
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks of the retained documents."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
