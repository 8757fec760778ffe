"""Tests for the toxicity and quality classifiers: sampling, solvers, edge cases and held-out accuracy."""

import random
import zlib
from collections import Counter
from functools import partial
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from polewright.llm import queries
from polewright.llm.examples import DistributedExamples, Examples, build_examples
from polewright.llm.naive_bayes import (
    PSEUDO_COUNT,
    SIGNIFICANCE_THRESHOLD,
    fit_classifier,
    sigmoid,
)
from polewright.llm.ngrams import words
from polewright.llm.quality import (
    LOG_ODDS_PER_MARGIN,
    dual_coordinate_descent,
    fit_quality,
)
from polewright.llm.sampling import (
    sample_balanced_by_label,
    drop_near_duplicates_by_label,
)
from polewright.llm.toxicity import drop_toxic, fit_toxicity, logistic_regression
from tests.llm.corpus import make_documents, generate_text, stored
from tests.support import assert_rows_equal, make_dataframe

LABEL_SCHEMA = "doc_id bigint, label int"
# Synthetic token that stands in for a toxic word.
TOXIC_WORD = "quixwhych"


def make_toxic_text(seed):
    return f"{generate_text(seed, 20)} {TOXIC_WORD} {generate_text(-seed, 20)}"


def make_repetitive_text(seed):
    return " ".join(word for word in generate_text(seed, 8).split() for _ in range(5))


def make_near_duplicates(text, count):
    # Synthetic edits: insert one unique word into each copy.
    tokens = text.split(" ")
    return [
        " ".join([*tokens[:pos], f"edit{pos}", *tokens[pos:]]) for pos in range(count)
    ]


def make_labelled_data(spark, positives, negatives):
    labels = [1] * len(positives) + [0] * len(negatives)
    return make_documents(spark, positives + negatives), make_dataframe(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def insults(spark):
    return make_labelled_data(
        spark,
        [make_toxic_text(seed) for seed in range(1, 30)],
        [generate_text(seed, 40) for seed in range(100, 300)],
    )


@pytest.fixture(scope="module")
def toxicity(insults):
    return fit_toxicity(*insults)


@pytest.fixture(scope="module")
def stutters(spark):
    return make_labelled_data(
        spark,
        [generate_text(n, 40) for n in range(150)],
        [make_repetitive_text(n) for n in range(200, 240)],
    )


@pytest.fixture(scope="module")
def quality(stutters):
    return fit_quality(*stutters)


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(0)
    matrix = (rng.random((120, 9)) < 0.3) * rng.normal(size=9)
    labels = (matrix.sum(axis=1) + rng.normal(size=120) > 0.7).astype(int)
    return matrix, Examples(*matrix.nonzero(), matrix[matrix.nonzero()], labels, 9)


def build_reference_matrices(tables, test_texts, extract_ngrams):
    """Return train and test matrices of scaled n-gram indicators (bias column last), labels and sample weights."""
    rows = tables[0].toPandas().merge(tables[1].toPandas())
    counts = [
        Counter(
            gram
            for text in rows.text[rows.label == label]
            for gram in extract_ngrams(text)
        )
        for label in (0, 1)
    ]
    proportions = np.array([counter.total() for counter in counts]) / sum(
        counter.total() for counter in counts
    )
    log_ratios = {}
    for gram in counts[0] | counts[1]:
        observed = np.array([counter[gram] for counter in counts])
        if (
            2
            * sum(
                n * np.log(n / (observed.sum() * p))
                for n, p in zip(observed, proportions)
                if n
            )
            >= SIGNIFICANCE_THRESHOLD
        ):
            log_ratios[gram] = np.diff(np.log(observed / proportions + PSEUDO_COUNT))[0]

    def vectorize(texts):
        return np.array(
            [
                [ratio * (g in ngrams) for g, ratio in log_ratios.items()] + [1]
                for ngrams in map(extract_ngrams, texts)
            ]
        )

    labels = rows.label.to_numpy()
    return (
        vectorize(rows.text),
        vectorize(test_texts),
        labels,
        len(labels) / (2 * np.bincount(labels)[labels]),
    )


def score_with_spark(spark, model, texts):
    return [
        score
        for (score,) in make_documents(spark, texts)
        .select(model.score("text"))
        .collect()
    ]


def test_toxicity_scores_match_reference_implementation(spark, insults, toxicity):
    def extract_ngrams(text):
        return {
            f" {text} "[start : start + n]
            for n in (4, 6, 8)
            for start in range(len(text) + 3 - n)
        }

    test_texts = [
        f"{generate_text(900 + length, 30)} {TOXIC_WORD[:length]}"
        for length in range(1, 10)
    ]
    x_train, x_test, labels, sample_weights = build_reference_matrices(
        insults, test_texts, extract_ngrams
    )
    coefs = np.zeros(x_train.shape[1])
    penalty = np.diag([5.0] * (x_train.shape[1] - 1) + [0])
    for _ in range(30):
        probs = sigmoid(x_train @ coefs)
        hessian = x_train.T * (sample_weights * probs * (1 - probs)) @ x_train + penalty
        coefs -= np.linalg.solve(
            hessian, x_train.T @ (sample_weights * (probs - labels)) + penalty @ coefs
        )
    assert score_with_spark(spark, toxicity, test_texts) == pytest.approx(
        sigmoid(x_test @ coefs), abs=0.01
    )


def test_quality_scores_match_reference_implementation(spark, stutters, quality):
    def extract_ngrams(text):
        tokens = text.split()
        shapes = [
            (len(token) >= 5, token == previous)
            for token, previous in zip(tokens, [None, *tokens])
        ]
        ngram_specs = [(tokens, 1), (tokens, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
        return {
            tuple(seq[start : start + n])
            for seq, n in ngram_specs
            for start in range(len(seq) - n + 1)
        }

    rng = random.Random(0)
    test_texts = [
        " ".join(
            w
            for w in generate_text(n, 9).split()
            for _ in range(rng.choice([1, 1, 1, 2, 3]))
        )
        for n in range(12)
    ]
    x_train, x_test, labels, sample_weights = build_reference_matrices(
        stutters, test_texts, extract_ngrams
    )
    x_signed = x_train * (2 * labels[:, None] - 1)
    duals = np.zeros(len(labels))
    kernel = x_signed @ x_signed.T
    step_size = 1 / np.linalg.eigvalsh(kernel)[-1]
    for _ in range(50_000):
        duals = np.clip(
            duals + step_size * (1 - kernel @ duals), 0, 0.05 * sample_weights
        )
    expected = sigmoid(LOG_ODDS_PER_MARGIN * x_test @ (duals @ x_signed))
    assert score_with_spark(spark, quality, test_texts) == pytest.approx(
        expected, abs=0.03
    )


def test_large_near_duplicate_group_is_sampled_once(spark):
    documents, labels = make_labelled_data(
        spark,
        make_near_duplicates(generate_text(0, 500), 400)
        + [generate_text(n, 30) for n in range(1, 20)],
        ["a"],
    )
    sample = sample_balanced_by_label(
        documents, drop_near_duplicates_by_label(documents, labels), 40
    ).where("label = 1")
    assert sample.count() == 20 and sample.where("length(text) > 1000").count() == 1


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 7) AS label"
    )
    sample, repartitioned_sample = (
        sample_balanced_by_label(df.repartition(num_partitions), df, 100)
        for num_partitions in (1, 5)
    )
    assert_rows_equal(sample.groupBy("label").count(), [(0, 50), (1, 7)])
    assert_rows_equal(sample, repartitioned_sample)
    rebalanced = sample_balanced_by_label(
        df, df.withColumn("label", F.col("doc_id") < 600), 400
    )
    assert [
        row["count"] for row in rebalanced.groupBy("label").count().collect()
    ] == pytest.approx([200, 200], abs=25)


def test_features_are_scaled_by_their_log_count_ratios(spark):
    documents, labels = make_labelled_data(
        spark, [f"yes yes x{n}" for n in range(20)], [f"no y{n}" for n in range(60)]
    )

    def fit_unit_weights(examples):
        return np.ones(examples.width), 0.0

    model = fit_classifier(
        documents, labels, lambda texts: [words(texts)], fit_unit_weights, 1_000
    )
    log_ratio = np.log((80 + PSEUDO_COUNT) / PSEUDO_COUNT)
    expected = sigmoid(np.array([log_ratio, -log_ratio, 0, 0]))
    assert model.probabilities(["yes", "no no", "x1", "yes no"]) == pytest.approx(
        expected
    )


def test_logistic_regression_converges_to_optimum(examples):
    matrix, sparse = examples
    with mock.patch.object(
        Examples, "times", autospec=True, side_effect=Examples.times
    ) as times_spy:
        weights, bias = logistic_regression(sparse, penalty=2.0)
    assert times_spy.call_count < 30
    residuals = sparse.balance() * (sigmoid(matrix @ weights + bias) - sparse.labels)
    np.testing.assert_allclose(
        [*(residuals @ matrix + 2.0 * weights), residuals.sum()], 0, atol=1e-4
    )


def test_dual_coordinate_descent_converges_to_optimum(examples):
    matrix, sparse = examples

    def objective(coefs):
        margins = (2 * sparse.labels - 1) * (matrix @ coefs[:-1] + coefs[-1])
        return coefs @ coefs / 2 + 0.3 * sparse.balance() @ np.maximum(0, 1 - margins)

    solution = np.append(
        *dual_coordinate_descent(sparse, cost=0.3, tolerance=1e-7, max_passes=20_000)
    )
    perturbations = np.random.default_rng(1).normal(
        scale=1e-3, size=(2_000, len(solution))
    )
    assert objective(solution) <= min(
        objective(solution + delta) for delta in perturbations
    )


@pytest.mark.parametrize(
    "solve",
    [
        partial(logistic_regression, penalty=2.0, max_steps=3),
        partial(dual_coordinate_descent, cost=0.3, max_passes=2),
    ],
)
def test_distributed_training_matches_training_on_driver(
    spark, examples, monkeypatch, solve
):
    matrix, sparse = examples
    rows = [
        (-key, int(sparse.labels[key]), np.flatnonzero(row).tolist())
        for key, row in enumerate(matrix)
    ]
    df = make_dataframe(
        spark, rows, "key bigint, label int, features array<int>"
    ).repartition(3)
    scales = matrix.sum(axis=0)
    local = build_examples(df, scales)
    monkeypatch.setattr("polewright.llm.examples.DRIVER_ENTRIES", 150)
    distributed = build_examples(df, scales)
    assert isinstance(local, Examples) and isinstance(distributed, DistributedExamples)
    np.testing.assert_allclose(
        np.append(*solve(distributed)), np.append(*solve(local)), atol=1e-12
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_frequently_quoted_passage_does_not_displace_rarer_features(spark, fit):
    texts_with_quote = [
        f"{generate_text(0, 3_000)} {generate_text(seed, 1_000)}"
        for seed in range(500, 540)
    ]
    positives = [*texts_with_quote, *(make_toxic_text(seed) for seed in range(1, 21))]
    model = fit(
        *make_labelled_data(
            spark, positives, [generate_text(seed, 1_000) for seed in range(100, 300)]
        )
    )
    neutral_score, toxic_score = model.probabilities(
        ["x" * len(TOXIC_WORD), TOXIC_WORD]
    )
    assert toxic_score > neutral_score


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_near_duplicates_count_once_per_label(spark, fit):
    duplicates = make_near_duplicates(generate_text(0, 500), 43)
    model = fit(
        *make_labelled_data(
            spark, duplicates[:40], [*duplicates[40:], generate_text(1, 500)]
        )
    )
    assert model.probabilities([duplicates[0]]) == pytest.approx([2 / 5])


def test_per_language_recall_is_robust_to_near_duplicates(spark, data_root):
    rows = stored(data_root / "sf0.1", "documents").merge(
        stored(data_root / "sf0.1", "labels")
    )
    held_out = rows.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1)
    train_rows = rows[~held_out]
    test_rows = rows[held_out]
    original = min(
        train_rows[train_rows.toxic == 1].text, key=lambda text: abs(len(text) - 12_000)
    )
    duplicates = pd.DataFrame(
        {
            "doc_id": range(-100, 0),
            "text": make_near_duplicates(original, 100),
            "toxic": 1,
        }
    )

    def compute_flag_rates(labelled_rows):
        df = spark.createDataFrame(
            labelled_rows[["doc_id", "text", "toxic"]]
        ).withColumnRenamed("toxic", "label")
        scores = fit_toxicity(df, df).probabilities(list(test_rows.text))
        return (
            test_rows.assign(flagged=scores >= 0.7)
            .groupby(["toxic", "lang"])
            .flagged.mean()
        )

    baseline = compute_flag_rates(train_rows)
    with_duplicates = compute_flag_rates(pd.concat([train_rows, duplicates]))
    assert with_duplicates.to_dict() == pytest.approx(baseline.to_dict(), abs=0.03)
    assert with_duplicates[1].min() > 0.5 and with_duplicates[0].max() < 0.01


def test_detects_toxic_word_regardless_of_form_and_position(spark, toxicity):
    long_text = generate_text(1_000, 100_000)
    toxic_texts = [
        make_toxic_text(999),
        f"you {TOXIC_WORD.upper()}S!",
        f"{long_text} {TOXIC_WORD}",
    ]
    assert min(score_with_spark(spark, toxicity, toxic_texts)) > 0.7
    assert (
        max(score_with_spark(spark, toxicity, [generate_text(998, 40), long_text, ""]))
        < 0.3
    )


def test_detects_repetition_of_unseen_words(spark, quality):
    texts = [
        generate_text(999, 40),
        generate_text(998, 50_000),
        make_repetitive_text(997),
        "uh " * 9 + "whatever " * 9,
        "",
    ]
    scores = np.array(score_with_spark(spark, quality, texts))
    assert scores[:2].min() > 0.7 > 0.3 > scores[2:4].max()
    assert 0 <= scores[4] <= 1


@pytest.mark.parametrize(
    ("fit", "tables", "fitted"),
    [(fit_toxicity, "insults", "toxicity"), (fit_quality, "stutters", "quality")],
)
def test_fit_ignores_duplicates_invalid_labels_and_extra_columns(
    spark, request, fit, tables, fitted
):
    (documents, labels), baseline = map(request.getfixturevalue, (tables, fitted))
    invalid_labels = make_dataframe(
        spark, [(None, 1), (3, None), (4, 7), (10_000, 1)], LABEL_SCHEMA
    )
    documents = (
        documents.union(documents)
        .withColumns({"label": F.lit("x"), "count": F.lit(0)})
        .repartition(5)
    )
    model = fit(
        documents,
        labels.union(labels).union(invalid_labels).withColumn("text", F.lit(1)),
    )
    assert (model.weights.tolist(), model.bias) == (
        baseline.weights.tolist(),
        baseline.bias,
    )


def test_drop_toxic_leaves_other_rows_unchanged(spark, toxicity):
    rows = [
        (1, None, 0.9),
        (None, "", None),
        (3, "fine", 1.0),
        (3, "fine", 1.0),
        (4, TOXIC_WORD, 0.0),
    ]
    documents = make_dataframe(spark, rows, "doc_id bigint, text string, score double")
    assert_rows_equal(drop_toxic(documents, toxicity), rows[:-1])
    assert drop_toxic(documents.limit(0), toxicity).isEmpty()


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize(
    ("positives", "negatives", "share"),
    [([], [], 0.5), (["a", None], [], 0.75), ([""], [None], 0.5)],
)
def test_scores_fall_back_to_class_prior_without_features(
    spark, fit, positives, negatives, share
):
    model = fit(*make_labelled_data(spark, positives, negatives))
    assert_rows_equal(
        make_documents(spark, [None, "some text"]).select(model.score("text")),
        [(share,), (share,)],
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", (3, 1), 0.7),
        (queries.quality_scores, "quality", (5, 0), 0.3),
    ],
)
def test_queries_are_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path, query, label, fold, threshold
):
    result = query(spark, data_dir)
    labels = stored(data_dir, "labels")
    scores = result.toPandas()
    assert sorted(scores.doc_id) == sorted(stored(data_dir, "documents").doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= threshold)).all()
    )
    test_rows = scores[scores.held_out].merge(labels)
    assert (test_rows.predicted == test_rows[label]).groupby(
        test_rows[label]
    ).mean().mean() > 0.88

    labels.loc[labels.doc_id.isin(test_rows.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    stored(data_dir, "documents").assign(lang="xx", source="xx").to_parquet(
        tmp_path / "documents.parquet"
    )
    assert_rows_equal(query(spark, str(tmp_path)), result, tolerance=0)
