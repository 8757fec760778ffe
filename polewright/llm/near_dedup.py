"""Near-duplicate clustering by the weighted Jaccard similarity of word shingles.

Documents with identical bags of shingles are reduced to one representative. Representatives become candidates when
they share an LSH band of their BagMinHash signatures, and an edge is added only after their exact multiset overlap is
verified. Buckets are neither capped nor expanded into all pairs:

1. Each bucket member is compared with the bucket's pivot, its most central member. This resolves groups of copies.
2. Buckets that still span several clusters go through a prefix filter (Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection", 2008): two texts can be near duplicates only if they share one of their rarest shingles.
   This resolves widely quoted passages, and templates that many texts fill in differently.
3. The rest are partitioned into blocks of bounded size. A text is sent only to blocks that share a prefix shingle with
   it, so cost scales with the number of real candidates. Each block pair returns only edges that merge two clusters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polewright.llm.bag_minhash import WeightedBags, compute_band_keys
from polewright.llm.batches import flatten_lists, to_list_array, map_texts
from polewright.llm.selection import prefilter_by_key, filter_by_ids, exclude_by_ids
from polewright.llm.skew import salted_join, with_group_summary, with_rare_group_summary
from polewright.relational.components import connected_components
from polewright.relational.joins import lookup
from polewright.runtime.scratch import materialize

# Per-document overhead added to the shingle count when sizing blocks. Also bounds the number of documents per block.
DOCUMENT_WEIGHT = 200
CHUNK_COLUMNS = 2_048
# A pivot's bag is replicated once per MEMBERS_PER_COPY members of its buckets, up to MAX_COPIES times.
MEMBERS_PER_COPY, MAX_COPIES = 512, 1 << 16
# Maximum signature length, maximum LSH false negative rate at the threshold, and minimum supported threshold.
MAX_COMPONENTS = 160
MAX_MISS = 4e-6
LEAST_THRESHOLD = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Unless both are given, ``bands`` and ``band_rows`` are derived from the threshold: the longest bands (which give the
    fewest false positives) whose false negative rate at the threshold is at most ``MAX_MISS``. The default gives
    32 bands of 5 rows, which miss three pairs in a million, and fewer than one in a trillion at similarity 0.9 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int | None = None
    band_rows: int | None = None
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not LEAST_THRESHOLD <= self.threshold <= 1:
            raise ValueError(
                f"The threshold must be from {LEAST_THRESHOLD} to 1, not {self.threshold}"
            )
        if (self.bands is None) != (self.band_rows is None):
            raise ValueError("Give both bands and band_rows, or neither")

    @classmethod
    def allowing(cls, edit_rate: float, shingle_words: int = 5) -> SimilarityConfig:
        """Create a config whose threshold matches copies with up to ``edit_rate`` replaced words per shingle of text.

        This holds wherever the edits occur. At worst, each removes ``shingle_words`` shingles and adds as many new ones.
        """
        changed_fraction = edit_rate * shingle_words
        return cls(
            math.floor((1 - changed_fraction) / (1 + changed_fraction) * 1e6) / 1e6,
            shingle_words,
        )

    @property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and the number of rows per band."""
        if self.bands is not None:
            return self.bands, self.band_rows
        band_lengths = range(MAX_COMPONENTS, 0, -1)
        candidates = (
            (bands, rows)
            for rows in band_lengths
            for bands in range(1, MAX_COMPONENTS // rows + 1)
        )
        return next(
            (bands, rows)
            for bands, rows in candidates
            if (1 - self.threshold**rows) ** bands <= MAX_MISS
        )

    def reached(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether two bags meet the Jaccard threshold, given their overlap and the sum of their sizes."""
        return overlap / (total_size - overlap) >= self.threshold

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a near duplicate that shares at most ``overlap`` with a bag of ``size``."""
        return F.floor(overlap / self.threshold + overlap - size + 1e-6)

    def sketch(self, texts: list[str]) -> pa.StructArray:
        bags, (bands, rows) = (
            WeightedBags.of_shingles(texts, self.shingle_words),
            self.banding,
        )
        band_keys = compute_band_keys(bags.signatures(bands * rows), bands)
        fields = [
            bags.fingerprints(),
            bags.sizes(),
            to_list_array(band_keys.ravel(), np.full(len(texts), bands)),
        ]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "buckets"])

    def bag(self, texts: list[str]) -> pa.ListArray:
        bags = WeightedBags.of_shingles(texts, self.shingle_words)
        return to_list_array(bags.numbered(), bags.sizes())


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with its cluster id (``class_id``) and input row count (``n_rows``).

    A cluster is a connected component of near duplicates, identified by its smallest ``doc_id``. Words are lowercased
    runs of letters and digits. Texts shorter than a shingle match only texts with the same words. Texts without words
    match only identical texts, with null treated as empty. Long texts are not truncated. Rows with a null id are
    excluded, other columns are not read, and empty input returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    sketch = map_texts(
        "text",
        similarity.sketch,
        "fingerprint binary, size bigint, buckets array<bigint>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")
    )

    members = _find_shared_bucket_members(sketches)
    pivot_checks = _plan_pivot_checks(members, similarity)
    candidates = (
        prefilter_by_key(texts, pivot_checks, "doc_id")
        .dropDuplicates(["doc_id"])
        .join(pivot_checks, "doc_id")
    )
    bags = materialize(
        candidates.withColumn(
            "bag", map_texts("text", similarity.bag, "array<bigint>")
        ).drop("text")
    )
    clusters = materialize(_find_class_components(_find_pivot_edges(bags, similarity)))
    prefixes = materialize(
        _find_shared_prefixes(
            _find_unresolved_documents(members, clusters), bags, similarity
        )
    )

    documents = sketches.groupBy("doc_id", "fingerprint").agg(
        F.count("*").alias("n_rows")
    )
    documents = with_group_summary(
        documents, "fingerprint", {"class_id": F.min("doc_id")}, salt_by="doc_id"
    )
    documents = _merge_classes(documents, clusters)
    if not prefixes.isEmpty():
        block_pairs = materialize(_assign_block_pairs(prefixes, similarity))
        documents = _merge_classes(
            documents,
            _find_class_components(
                _links_between_blocks(block_pairs, bags, similarity)
            ),
        )
    return documents.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.sum("n_rows").alias("n_rows")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per cluster, the one with the smallest ``doc_id``. All rows with a null id are kept."""
    clusters = cluster_near_duplicates(documents, similarity)
    is_canonical = F.col("doc_id") == F.col("class_id")
    duplicate_ids = materialize(
        clusters.where(~is_canonical | (F.col("n_rows") > 1)).select(
            "doc_id", is_canonical.alias("stays")
        )
    )
    unaffected_docs = exclude_by_ids(documents, duplicate_ids)
    repeated_ids = duplicate_ids.where("stays")
    if repeated_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(documents, repeated_ids).dropDuplicates(["doc_id"])
    )


def _find_class_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges, "one", "other")
    return components.select(
        F.col("node").alias("class_id"), F.col("component").alias("merged")
    )


def _merge_classes(rows: DataFrame, components: DataFrame) -> DataFrame:
    rows = lookup(rows, components, ["class_id"])
    return rows.withColumn("class_id", F.coalesce("merged", "class_id")).drop("merged")


def _find_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of LSH buckets that contain several distinct bags, with the bucket size in ``members``.

    A member's ``rank`` increases with the total size of its buckets. It is highest for the original among edited
    copies, and for the text with the least unique content among those that quote a passage.
    """
    unique_sketches = sketches.groupBy("fingerprint", "size").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    entries = materialize(unique_sketches.drop("fingerprint")).select(
        "doc_id", "size", F.explode("buckets").alias("bucket")
    )
    shared = with_rare_group_summary(
        entries,
        "bucket",
        {"members": F.count("*")},
        "doc_id",
        keep=F.col("members") > 1,
    )
    total_members = F.sum("members").over(Window.partitionBy("doc_id"))
    return materialize(
        shared.withColumn(
            "rank", F.struct(total_members.alias("company"), "doc_id", "size")
        ).drop("size")
    )


def _plan_pivot_checks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the pivot replicas to compare each member with (``pivots``) and its own replica count (``copies``).

    A member has at most one pivot per band. Both columns are joined to the text, so a bag is shuffled only
    to the partitions where it is compared.
    """
    with_pivot = with_group_summary(
        members, "bucket", {"pivot": F.max("rank")}, salt_by="doc_id"
    )
    total_size = F.col("rank.size") + F.col("pivot.size")
    is_pivot = F.col("doc_id") == F.col("pivot.doc_id")
    max_overlap = F.least("rank.size", "pivot.size")
    num_replicas = F.least(
        F.ceil(F.col("pivot.company") / MEMBERS_PER_COPY), F.lit(MAX_COPIES)
    )
    replica = F.struct(
        F.col("pivot.doc_id").alias("pivot"),
        F.pmod(F.xxhash64("doc_id"), num_replicas).alias("copy"),
    )
    pivot_checks = with_pivot.groupBy("doc_id").agg(
        F.collect_set(
            F.when(~is_pivot & similarity.reached(max_overlap, total_size), replica)
        ).alias("pivots"),
        F.max(F.when(is_pivot, num_replicas)).alias("copies"),
    )
    return materialize(pivot_checks)


def _find_pivot_edges(bags: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    pivots = bags.select("doc_id", replica_id, "bag").toDF("pivot", "copy", "pivot_bag")
    pairs = bags.select("doc_id", "bag", F.inline("pivots")).join(
        pivots, ["pivot", "copy"]
    )
    is_match = similarity.reached(
        F.size(F.array_intersect("bag", "pivot_bag")),
        F.size("bag") + F.size("pivot_bag"),
    )
    return pairs.where(is_match).select("doc_id", "pivot").toDF("one", "other")


def _prefilter_bags(rows: DataFrame, bags: DataFrame) -> DataFrame:
    """Prefilter ``bags`` for a join with ``rows``, dropping most unmatched bags before the shuffle."""
    return prefilter_by_key(bags.select("doc_id", "bag"), rows, "doc_id")


def _filter_multi_class_keys(rows: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one cluster."""
    aggs["mixed"] = F.min("class_id") < F.max("class_id")
    return with_group_summary(
        rows, key, aggs, salt_by="doc_id", keep=F.col("mixed")
    ).drop("mixed")


def _find_unresolved_documents(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return documents that share a bucket with another cluster. Skip two-member buckets, which are already checked."""
    clusters = with_group_summary(
        clusters, "merged", {"class_size": F.count("*")}, salt_by="class_id"
    )
    members = members.where(F.col("members") > 2).select(
        "doc_id", "bucket", F.col("doc_id").alias("class_id")
    )
    unresolved = _filter_multi_class_keys(
        materialize(_merge_classes(members, clusters)), "bucket"
    )
    return materialize(unresolved.select("doc_id", "class_id", "class_size").distinct())


def _find_shared_prefixes(
    documents: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's shingles that could be the rarest it shares with a near duplicate in another cluster.

    The overlap is then limited to that shingle and the more frequent ones, and must meet the threshold given both sizes.
    A document is an ``outsider`` for a shingle unless its cluster is the largest with that shingle in a prefix.
    """
    shingles = documents.join(_prefilter_bags(documents, bags), "doc_id").withColumn(
        "size", F.size("bag")
    )
    shingles = shingles.select(
        *documents.columns, "size", F.explode_outer("bag").alias("shingle")
    )
    shared_shingles = _filter_multi_class_keys(
        shingles, "shingle", holders=F.count("*")
    )

    freq_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "shingle")
    window_cols = {
        "most_overlap": F.row_number().over(freq_window),
        "commonest": F.first("shingle").over(freq_window),
    }
    max_overlap = F.col("most_overlap")
    size = F.col("size")
    prefixes = shared_shingles.withColumns(window_cols).where(
        similarity.reached(max_overlap, max_overlap + size)
    )
    prefixes = materialize(
        prefixes.withColumn("reach", similarity.largest_partner(max_overlap, size))
    )

    largest_cluster = F.max_by("class_id", F.struct("class_size", "class_id"))
    candidates = _filter_multi_class_keys(
        prefixes,
        "shingle",
        least_size=F.min("size"),
        most_reach=F.max("reach"),
        lead=largest_cluster,
    )
    candidates = candidates.where("least_size <= reach AND size <= most_reach")
    return candidates.selectExpr(
        "doc_id",
        "class_id",
        "size",
        "commonest",
        "shingle",
        "class_id <> lead AS outsider",
    )


def _assign_block_pairs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each document and its ``block`` with every ``other`` block that may contain a near duplicate of it.

    Documents with the same most frequent shingle are hashed to the same few blocks, with separate blocks for
    ``outsider`` documents. The rest only need comparing with those, so a very large cluster is never self-joined.
    """
    documents = prefixes.groupBy("doc_id", "class_id", "size", "commonest").agg(
        F.xxhash64("commonest", F.bool_or("outsider")).alias("pool"),
        F.collect_list(F.struct("shingle", "outsider")).alias("prefix"),
    )
    num_blocks = F.ceil(
        F.sum(F.col("size") + DOCUMENT_WEIGHT) / similarity.block_shingles
    )
    documents = with_group_summary(
        documents, "pool", {"blocks": num_blocks}, salt_by="doc_id"
    )
    block_id = F.xxhash64("pool", F.pmod(F.xxhash64("doc_id"), "blocks")).alias("block")
    entries = materialize(
        documents.select("doc_id", "class_id", block_id, F.inline("prefix"))
    )

    # For each shingle, a block matches all ``outsider`` rows, and the other rows only if it has an ``outsider`` itself.
    index_entries = entries.withColumn(
        "outsider", F.explode(F.array(F.lit(True), ~F.col("outsider")))
    )
    join_key = F.xxhash64("shingle", "outsider").alias("need")
    block_index = index_entries.select(
        join_key, F.col("block").alias("other")
    ).distinct()
    probes = entries.select("doc_id", "class_id", "block", join_key)
    return (
        salted_join(probes, block_index, "need", salt_by="block")
        .drop("need")
        .distinct()
    )


def _links_between_blocks(
    seats: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between clusters. Each block pair is compared once, however many shingles the blocks share."""

    def compare_blocks(rows: pa.Table) -> pa.Table:
        left, right = (
            rows.filter(pc.equal(rows["block"], rows[side]))
            for side in ("left", "right")
        )
        return _find_merge_edges(left, right, similarity)

    pair_cols = {
        "left": F.least("block", "other"),
        "right": F.greatest("block", "other"),
    }
    assigned_bags = seats.join(_prefilter_bags(seats, bags), "doc_id").withColumns(
        pair_cols
    )
    return assigned_bags.groupBy("left", "right").applyInArrow(
        compare_blocks, "one bigint, other bigint"
    )


def _find_merge_edges(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return edges from each cluster to the smallest cluster id connected to it by matches between the two blocks."""
    flat_bags = [flatten_lists(block["bag"]) for block in (left, right)]
    is_match = similarity.reached(
        _compute_overlaps(*flat_bags), np.add.outer(flat_bags[0][1], flat_bags[1][1])
    )
    cluster_ids = np.concatenate([left["class_id"], right["class_id"]])
    merged_ids = cluster_ids.copy()
    for row in np.flatnonzero(is_match.any(axis=1)):
        connected_ids = np.append(
            merged_ids[len(left) :][is_match[row]], merged_ids[row]
        )
        merged_ids[np.isin(merged_ids, connected_ids)] = connected_ids.min()
    return pa.table({"one": cluster_ids, "other": merged_ids}).filter(
        cluster_ids != merged_ids
    )


def _compute_overlaps(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the pairwise overlaps of the left and right bags as a chunked product of indicator matrices."""
    shared_shingles = np.intersect1d(left[0], right[0])

    def to_sparse(
        values: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        is_shared = np.isin(values, shared_shingles)
        chunks, columns = np.divmod(
            np.searchsorted(shared_shingles, values[is_shared]), CHUNK_COLUMNS
        )
        return (
            np.repeat(np.arange(len(lengths)), lengths)[is_shared],
            chunks,
            columns,
            len(lengths),
        )

    def to_dense(
        chunk: int,
        rows: np.ndarray,
        chunks: np.ndarray,
        columns: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, CHUNK_COLUMNS), np.float32)
        matrix[rows[chunks == chunk], columns[chunks == chunk]] = 1
        return matrix

    overlaps = np.zeros((len(left[1]), len(right[1])))
    left_entries = to_sparse(*left)
    right_entries = to_sparse(*right)
    for chunk in range(-(-len(shared_shingles) // CHUNK_COLUMNS)):
        overlaps += to_dense(chunk, *left_entries) @ to_dense(chunk, *right_entries).T
    return overlaps
