"""Tests for near-duplicate detection: MinHash signatures are unbiased and clusters match brute force."""

import random
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from polewright.llm import near_dedup, queries
from polewright.llm.bag_minhash import WeightedBags
from polewright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from polewright.llm.ngrams import mix64
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    NO_BROADCAST_CONF,
    make_documents,
    generate_text,
    stored,
)
from tests.support import assert_rows_equal, make_dataframe, session_conf


def brute_force_clusters(texts, threshold=Fraction(4, 5)):
    bags = []
    for text in texts:
        words = re.findall(r"[^\W_]+", text.lower())
        bags.append(
            Counter(zip(*(words[start:] for start in range(5))))
            or Counter([tuple(words) or text])
        )
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(bags), 2):
        if (
            not a.keys().isdisjoint(b.keys())
            and (a & b).total() >= threshold * (a | b).total()
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(enumerate(labels))


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_bags(*weight_lists):
    rows = [
        (bag_id, i, weight)
        for bag_id, weights in enumerate(weight_lists)
        for i, weight in enumerate(weights)
        if weight
    ]
    bag_ids, elements, weights = map(np.array, zip(*rows))
    return WeightedBags(mix64(elements.astype(np.uint64)), weights, bag_ids)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5], [7]),
        ([3, 20, 0, 1], [30, 7, 4, 1]),
        ([1_000_000, 1], [700_000, 9]),
        ([1] * 900, [0] * 100 + [1] * 800),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    left_signature, right_signature = make_bags(one, other).signatures(20_000)
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = ["", generate_text(1, 3), generate_text(2, 400), "la " * 500]
    batch_signatures = WeightedBags.of_shingles(texts, 5).signatures(160)
    np.testing.assert_array_equal(
        batch_signatures,
        [WeightedBags.of_shingles([text], 5).signatures(160)[0] for text in texts],
    )


def measure_recall(config, edit_fraction, num_pairs=200):
    """Return the fraction of copies that share an LSH bucket with their original and meet the threshold.

    Edits are evenly spaced, which is the worst case for shingle overlap.
    """
    texts = [generate_text(seed, 404) for seed in range(num_pairs)]
    edit_positions = set(np.linspace(4, 399, round(400 * edit_fraction)).astype(int))
    copies = [
        " ".join(
            f"edit{i}" if i in edit_positions else word
            for i, word in enumerate(text.split())
        )
        for text in texts
    ]
    num_detected = 0
    for pair in map(list, zip(texts, copies)):
        (original_buckets, copy_buckets), bags = (
            config.sketch(pair).field("buckets").tolist(),
            config.bag(pair).tolist(),
        )
        overlap = len(set(bags[0]) & set(bags[1]))
        num_detected += not set(original_buckets).isdisjoint(
            copy_buckets
        ) and config.reached(overlap, sum(map(len, bags)))
    return num_detected / num_pairs


@pytest.mark.parametrize("changed_share", [0, 0.01, 0.03, 0.05, 0.1])
def test_full_recall_within_allowed_edit_fraction(changed_share):
    assert measure_recall(SimilarityConfig.allowing(changed_share), changed_share) == 1


def test_default_banding_has_low_recall_at_lower_threshold():
    assert SimilarityConfig().banding == (32, 5)
    assert (
        measure_recall(
            replace(SimilarityConfig.allowing(0.1), bands=32, band_rows=5), 0.1
        )
        < 0.3
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"bands": 8}]
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)


def test_clusters_match_brute_force_at_low_threshold(spark):
    texts = [
        apply_random_edits(generate_text(seed // 3, 150), seed, seed % 3 * 6)
        for seed in range(150)
    ]
    clusters = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(threshold=0.4)
    )
    assert_rows_equal(
        clusters.select("doc_id", "class_id"),
        brute_force_clusters(texts, Fraction(2, 5)),
    )


def test_clusters_match_brute_force(spark):
    original = generate_text(1, 200)
    passage = generate_text(2, 80)
    chain_words = generate_text(3, 400).split()
    texts = [
        # Edited copies without their original, so no cluster member is similar to all the others.
        *(apply_random_edits(original, seed, 1 + seed % 5) for seed in range(60)),
        # Near-duplicate pairs. Different pairs share most of their text but stay below the threshold.
        *(
            f"{passage} {generate_text(100 + seed // 2, 14 + seed % 2)}"
            for seed in range(60)
        ),
        *(f"{generate_text(200 + seed, 2 * seed)} {passage}" for seed in range(8, 30)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        # One pair exactly at the threshold and one just below it.
        *(generate_text(4, length) for length in (44, 54)),
        *(generate_text(5, length) for length in (43, 54)),
        # Identical shingles with different frequencies.
        *(f"{generate_text(6, 10)} " * repeats for repeats in (2, 9, 10)),
    ]
    random.Random(0).shuffle(texts)
    block_links_patch = mock.patch.object(
        near_dedup, "_links_between_blocks", wraps=near_dedup._links_between_blocks
    )
    with session_conf(spark, NO_BROADCAST_CONF), block_links_patch as block_links_spy:
        clusters = cluster_near_duplicates(
            make_documents(spark, texts),
            replace(SimilarityConfig(), block_shingles=3_000),
        )
        assert_rows_equal(
            clusters.select("doc_id", "class_id"), brute_force_clusters(texts)
        )
    assert block_links_spy.called


def test_large_clusters_and_shared_passage_skip_block_comparison(spark):
    original = generate_text(1, 150)
    passage = generate_text(2, 80)
    copies = [original] * 500 + [
        apply_random_edits(original, seed, 1) for seed in range(500)
    ]
    texts_with_passage = [
        f"{passage} {generate_text(100 + seed, 30)}" for seed in range(500)
    ]
    with mock.patch.object(
        near_dedup, "_links_between_blocks", side_effect=AssertionError
    ):
        clusters = cluster_near_duplicates(
            make_documents(spark, copies + texts_with_passage)
        )
    assert_rows_equal(
        clusters,
        [(doc_id, 0 if doc_id < 1_000 else doc_id, 1) for doc_id in range(1_500)],
    )


def test_templated_documents_are_compared_only_when_they_share_rare_shingles(spark):
    # Pairwise similarity is about 0.75, so these texts share LSH buckets and no pivot comparison resolves them.
    template = generate_text(1, 124)
    templated_texts = [f"{template} {generate_text(1_000 + i, 20)}" for i in range(900)]
    # Each matches one templated text but shares only one wide band with it, so it needs block comparison.
    near_duplicates = [
        f"{template} {generate_text(1_000 + i, 8)} {generate_text(5_000 + i, 12)}"
        for i in range(0, 900, 30)
    ]
    config = replace(SimilarityConfig(), bands=12, band_rows=1, block_shingles=2_000)
    with mock.patch.object(
        near_dedup, "_links_between_blocks", wraps=near_dedup._links_between_blocks
    ) as block_links_spy:
        clusters = cluster_near_duplicates(
            make_documents(spark, templated_texts + near_duplicates), config
        )
    assert_rows_equal(
        clusters.select("doc_id", "class_id"),
        list(enumerate([*range(900), *range(0, 900, 30)])),
    )
    assert 0 < block_links_spy.call_args.args[0].count() <= 4 * len(near_duplicates)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    retained_rows = [
        (1, None),
        (3, "?!"),
        (4, "!?"),
        (5, "Two words"),
        (7, "two other words"),
        (8, long_text),
        (None, "?!"),
    ]
    duplicate_rows = [
        (2, ""),
        (5, "Two words"),
        (6, "two,\nWORDS"),
        (6, "two,\nWORDS"),
        (9, f"new start {long_text}"),
    ]
    documents = make_dataframe(
        spark, retained_rows + duplicate_rows, DOCUMENT_SCHEMA
    ).withColumns({"class_id": F.lit("a"), "stays": F.lit("b")})
    assert_rows_equal(
        drop_near_duplicates(documents), [(*row, "a", "b") for row in retained_rows]
    )
    assert drop_near_duplicates(documents.limit(0)).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    texts = stored(data_dir, "documents").sort_values("doc_id").text.tolist()
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(texts)
    ]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
