"""Tests for language Bloom filters: sizing, false-positive correction, edge cases and held-out accuracy."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from polewright.llm import queries
from polewright.llm.language import LanguageBloomFilters, fit_languages
from polewright.llm.ngrams import MARK, normalize_characters
from tests.llm.corpus import SYLLABLES, make_documents, generate_text, stored
from tests.support import assert_rows_equal, make_dataframe

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_text(language, seed, length=60):
    return generate_text(seed, length, random.Random(language).sample(SYLLABLES, 8))


def extract_ngrams(text):
    return np.concatenate(
        [part.values for part in normalize_characters([text], MARK).ngrams([5])]
    )


def identify_languages(spark, filters, texts):
    return [
        tuple(row[0])
        for row in make_documents(spark, texts)
        .select(filters.identify("text"))
        .collect()
    ]


def build_filters(spark, profiles, max_bytes):
    labels = np.repeat(list(profiles), [len(ngrams) for ngrams in profiles.values()])
    table = pa.table(
        {
            "label": labels,
            "ngram": np.concatenate(list(profiles.values())).view(np.int64),
        }
    )
    return LanguageBloomFilters.of(spark.createDataFrame(table), [5], max_bytes)


def test_corrected_hit_rates_approximate_exact_hit_rates(spark):
    profiles = {
        f"l{i:02}": np.unique(extract_ngrams(generate_text(i, 400 * (1 + i))))
        for i in range(11)
    }
    filters = build_filters(spark, profiles, 1 << 26)
    text = f"{generate_text(3, 1_000)} {generate_text(99, 4_000)}"
    expected = [
        np.isin(extract_ngrams(text), profiles[language]).mean()
        for language in filters.languages
    ]
    assert filters.false_positive_rates.max() > 0.012
    assert filters.shares([text])[0] == pytest.approx(expected, abs=0.008)
    assert filters.shares([generate_text(10, 50)])[0, 10] == pytest.approx(1)


def test_small_filters_have_no_false_negatives_and_saturated_filter_scores_zero(spark):
    profiles = {
        "large": np.unique(extract_ngrams(generate_text(1, 4_000))),
        "small": np.unique(extract_ngrams(generate_text(2, 3))),
    }
    filters = build_filters(spark, profiles, 1 << 15)
    text = generate_text(3, 6_000)
    assert filters.cells.nbytes == 1 << 15 and filters.false_positive_rates[0] > 0.3
    assert filters.shares([generate_text(1, 4_000)])[0, 0] == pytest.approx(1)
    assert filters.shares([text])[0, 0] == pytest.approx(
        np.isin(extract_ngrams(text), profiles["large"]).mean(), abs=0.03
    )
    assert build_filters(spark, profiles, 512).shares(
        [generate_text(2, 3)]
    ).tolist() == [[0, 1]]


def test_fit_and_predictions_match_set_based_reference(spark):
    def extract_reference_ngrams(text):
        normalized = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        return [
            normalized[start : start + n]
            for n in (3, 5)
            for start in range(len(normalized) - n + 1)
        ]

    def generate_dialect_text(language, seed, length):
        return generate_text(
            seed,
            length,
            SYLLABLES[3 * language : 3 * language + 12] + SYLLABLES[:2] * language,
        )

    rows = [
        (n, generate_dialect_text(n % 4, n, 40 + 60 * (n % 4)), str(n % 4))
        for n in range(60)
    ]
    ngram_counts = defaultdict(Counter)
    for _, text, language in rows:
        ngram_counts[language].update(extract_reference_ngrams(text))
    frequencies = [
        {gram: n / counts.total() for gram, n in counts.items()}
        for _, counts in sorted(ngram_counts.items())
    ]
    profiles = [
        {
            g
            for g, freq in lang_freqs.items()
            if 4 * freq >= max(other.get(g, 0) for other in frequencies)
        }
        for lang_freqs in frequencies
    ]

    texts = [
        f"{generate_dialect_text(n % 4, -n, 900)} {generate_dialect_text(n % 3, -n, 300)}"
        for n in range(100, 112)
    ]
    expected = np.array(
        [
            [
                np.mean([gram in profile for gram in extract_reference_ngrams(text)])
                for profile in profiles
            ]
            for text in texts
        ]
    )
    filters = fit_languages(make_dataframe(spark, rows, LABELLED_SCHEMA))
    assert filters.shares(texts) == pytest.approx(expected, abs=0.03)
    assert [
        language for language, _ in identify_languages(spark, filters, texts)
    ] == list(map(str, expected.argmax(axis=1)))


def test_identifies_every_language_with_millions_of_ngrams(spark):
    # Two synthetic languages with large alphabets. The second uses each of its words only once.
    def generate_vocabulary(seed, count):
        rng = random.Random(seed)
        return [
            "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(6))
            for _ in range(count)
        ]

    vocabularies = {
        "common": generate_vocabulary(1, 110_000),
        "rare": generate_vocabulary(2, 130_000),
    }
    rng = random.Random(0)
    train_rows = [
        (" ".join(words[n::50]), label)
        for label, words in vocabularies.items()
        for n in range(50)
    ]
    train_rows += [(generate_language_text("plain", n), "plain") for n in range(50)]
    filters = fit_languages(
        make_dataframe(
            spark, [(n, *row) for n, row in enumerate(train_rows)], LABELLED_SCHEMA
        )
    )
    assert filters.cells.size > 8_000_000

    test_rows = [
        (" ".join(rng.sample(words, 8)), label)
        for label, words in vocabularies.items()
        for _ in range(100)
    ]
    test_rows += [
        (generate_language_text("plain", -n, 10), "plain") for n in range(100, 200)
    ]
    predictions = filters.best_languages([text for text, _ in test_rows])
    assert [language for language, _ in predictions] == [
        label for _, label in test_rows
    ]
    assert min(score for _, score in predictions) > 0.6


def test_handles_more_than_eight_languages_with_class_imbalance(spark):
    languages = [f"l{i}" for i in range(20)]
    labels = languages * 5 + ["l0"] * 1_000
    rows = [
        (doc_id, generate_language_text(language, doc_id), language)
        for doc_id, language in enumerate(labels)
    ]
    filters = fit_languages(make_dataframe(spark, rows, LABELLED_SCHEMA), max_rows=200)
    texts = [generate_language_text(language, -1, 15) for language in languages]
    assert [
        language for language, _ in identify_languages(spark, filters, texts)
    ] == languages

    majority_last_text = f"{generate_language_text('l1', 1, 30_000)} {generate_language_text('l2', 2, 60_000)}"
    assert identify_languages(spark, filters, [majority_last_text])[0][0] == "l2"


def test_handles_null_duplicate_and_empty_input(spark):
    rows = [
        (1, "aaa", "b"),
        (1, "aaa", "b"),
        (2, "aaa", "a"),
        (3, None, "c"),
        (4, "zzz", None),
        (None, "zzz", "d"),
    ]
    documents = make_dataframe(
        spark, [*rows, (5, "日本語です", "ja")], LABELLED_SCHEMA
    ).withColumn("label", F.lit(0))
    texts = [None, "", "12 + 3!", "AAA", "zzz", "日本語です"]
    expected = [("und", 0.0)] * 3 + [("a", 1.0), ("a", 0.0), ("ja", 1.0)]
    assert identify_languages(spark, fit_languages(documents), texts) == expected
    assert identify_languages(spark, fit_languages(documents.limit(0)), texts) == [
        ("und", 0.0)
    ] * len(texts)


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir, tmp_path
):
    result = queries.predicted_languages(spark, data_dir)
    documents = stored(data_dir, "documents")
    joined = result.toPandas().merge(documents, validate="1:1")
    assert len(joined) == len(documents) and joined.score.between(0, 1).all()
    assert (joined.lang == joined.lang_pred)[joined.held_out].mean() > 0.98

    joined.assign(lang=joined.lang.mask(joined.held_out, "xx"))[
        list(documents)
    ].to_parquet(tmp_path / "documents.parquet")
    assert_rows_equal(
        queries.predicted_languages(spark, str(tmp_path)), result, tolerance=0
    )
