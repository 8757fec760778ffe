"""Predefined corpus queries. Each takes a session and a data directory, and applies one operator to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.llm.batches import configure_arrow_batch_size
from polewright.llm.clustering import quantize_embeddings, k_means
from polewright.llm.decontamination import flag_contaminated
from polewright.llm.language import fit_languages
from polewright.llm.line_dedup import dedup_lines
from polewright.llm.naive_bayes import LinearClassifier
from polewright.llm.near_dedup import cluster_near_duplicates
from polewright.llm.packing import chunk_documents, pack_pieces
from polewright.llm.personal_data import detect_pii
from polewright.llm.quality import fit_quality
from polewright.llm.resampling import fit_importance, resample
from polewright.llm.sampling import in_fold
from polewright.llm.search import quantize_to_term_vectors, top_k
from polewright.llm.tables import read_table
from polewright.llm.tokens import Encoding, resolve_tokenizer_path
from polewright.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from polewright.llm.warc_reader import read_warc, resolve_revisits
from polewright.llm.warc_writer import PAGE_ID_HEADER, payload_digest, write_warc
from polewright.runtime.scratch import materialize, new_scratch_path

QUALITY_THRESHOLD = 0.3
# Each pair is (number of folds, held-out fold).
TOXICITY_FOLD = (3, 1)
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)
QUERY_STRIDE, NEIGHBOURS = 50, 5
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4_096
DIMENSIONS = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2
DRAWN_PERCENT, DRAW_SEED = 25, 7


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all the others, in whole numbers."""
    vectors = quantize_to_term_vectors(
        _read_input(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = top_k(
        vectors.where(F.col("id") % QUERY_STRIDE == 0),
        vectors,
        NEIGHBOURS,
        skip_own_id=True,
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, returning each document's line counts and a digest of its remaining text."""
    deduplicated = dedup_lines(
        _read_input(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four main kinds, plus all spans and their scores."""
    detected = _read_input(spark, data_dir, "documents").select(
        "doc_id", detect_pii("text").alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.col("spans.score").alias("span_scores"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    return _score_documents(
        _read_input(spark, data_dir, "documents"),
        fit_toxicity_model(spark, data_dir),
        TOXICITY_FOLD,
        TOXICITY_THRESHOLD,
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    documents = _read_input(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_FOLD)
    best_match = fit_languages(documents.where(~held_out)).identify("text")
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), best_match.alias("best")
    )
    return predicted.select(
        "doc_id", "held_out", F.col("best.language").alias("lang_pred"), "best.score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels from training."""
    documents = _read_input(spark, data_dir, "documents")
    model = fit_quality(
        documents, _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    )
    return _score_documents(documents, model, QUALITY_FOLD, QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document, or each piece of a longer one, in 4,096-token training sequences."""
    return build_packing_plan(_read_input(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster and flag the representative to keep."""
    clusters = cluster_near_duplicates(_read_input(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("keep")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        _read_input(spark, data_dir, "documents"),
        _read_input(spark, data_dir, "benchmark"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=40) and squared distance, with the inertia and a centroid digest."""
    vectors = quantize_embeddings(
        _read_input(spark, data_dir, "embeddings"), "vec_id", "embedding", DIMENSIONS
    )
    clustering = k_means(vectors, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    clusters = clustering.clusters().select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clustering.assignments.agg(F.sum("distance")).scalar().alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    assignments = clustering.assignments.join(F.broadcast(clusters), "cluster")
    return assignments.select(
        F.col("id").alias("vec_id"), "cluster", "distance", *clusters.columns[1:]
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 25% sample."""
    documents = _read_input(spark, data_dir, "documents")
    importance = fit_importance(documents, _read_input(spark, data_dir, "benchmark"))
    return resample(documents, importance, DRAWN_PERCENT, seed=DRAW_SEED).drop(
        "n_words"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC, returning each payload's size and digest and, for revisits, the original page."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(_read_input(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).select(
        F.col("fields")[PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("sha1"),
        "record_type",
        "record_id",
        "refers_to",
        "stated_digest",
    )
    return resolve_revisits(
        materialize(records), ["page_id", "payload_bytes", "sha1"]
    ).select(
        "page_id",
        "original.payload_bytes",
        payload_digest("original.sha1").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> LinearClassifier:
    """Train the model used by ``toxicity_scores``."""
    labels = _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    return fit_toxicity(_read_input(spark, data_dir, "documents"), labels)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Compute the ``packed_pieces`` result for ``documents``. A checksum replaces the token ids to avoid shuffling them."""
    encoding = Encoding.from_file(
        resolve_tokenizer_path(TOKENIZER), END_ID, by_word=True
    )
    pieces = chunk_documents(documents, encoding, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def _read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str, fold: tuple[int, int]
) -> DataFrame:
    labels = _read_input(spark, data_dir, "labels").where(~in_fold("doc_id", *fold))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def _score_documents(
    documents: DataFrame,
    model: LinearClassifier,
    fold: tuple[int, int],
    threshold: float,
) -> DataFrame:
    scored = documents.select(
        "doc_id",
        in_fold("doc_id", *fold).alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
