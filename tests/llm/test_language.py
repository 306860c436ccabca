import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from reelwise.llm import jobs
from reelwise.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "text string, lang string"

# Syllables for two synthetic languages.
SYLLABLES = {"ka": ["ka", "ri", "to", "mu"], "zo": ["zö", "che", "ung", "ri"]}


def make_language_text(language, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def kernel(left, right):
        left_ngrams, right_ngrams = (
            {
                f"   {text}   "[i : i + n]
                for n in (1, 2, 3)
                for i in range(len(text) + 3)
            }
            for text in (left, right)
        )
        return (
            len(left_ngrams & right_ngrams)
            / (len(left_ngrams) * len(right_ngrams)) ** 0.5
        )

    examples = [
        (make_language_text(lang, 3, seed), lang)
        for lang in SYLLABLES
        for seed in range(8)
    ]
    test_texts = [
        make_language_text(lang, 4, seed) for lang in SYLLABLES for seed in (20, 21)
    ] + ["rika chezö"]
    gram = np.array([[kernel(a, b) for a, _ in examples] for b, _ in examples])
    one_hot_labels = np.array(
        [[label == lang for lang in SYLLABLES] for _, label in examples]
    )
    coefficients = np.linalg.solve(gram + 0.1 * np.eye(len(gram)), one_hot_labels)
    expected_scores = (
        np.array([[kernel(a, b) for b, _ in examples] for a in test_texts])
        @ coefficients
    )

    model = fit_language_model(make_df(spark, examples * 2, LABELLED_SCHEMA), ridge=0.1)
    result = collect_sorted(
        identify_languages(make_documents_df(spark, list(enumerate(test_texts))), model)
    )
    assert [row[1] for row in result] == [
        list(SYLLABLES)[i] for i in expected_scores.argmax(axis=1)
    ]
    assert [row[2] for row in result] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-5
    )


def test_handles_edge_case_rows(spark):
    examples = [
        (make_language_text(lang, 30, seed), lang)
        for lang in SYLLABLES
        for seed in range(40)
    ]
    examples += [(None, "xx"), ("123", "yy"), ("unlabelled", None)]
    model = fit_language_model(
        with_conflicting_columns(make_df(spark, examples, LABELLED_SCHEMA)), 20, 8
    )
    assert model.languages == ["ka", "zo"]
    normal_text = make_language_text("ka", 20, 99)
    long_text = "ka" + " " * 2_000_000 + make_language_text("zo", 50, 99).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, normal_text),
        (4, long_text),
        (4, long_text),
        (5, "другой"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = collect_sorted(identify_languages(docs, model))
    assert [row[1] for row in result[:6]] == ["ka", "und", "und", "und", "zo", "zo"]
    assert [row[2] for row in result[1:4]] == [0, 0, 0]
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [(None,), (4,), (4,)]


def test_language_is_undetermined_without_labels(spark):
    model = fit_language_model(make_df(spark, [("words", None)], LABELLED_SCHEMA))
    assert collect_sorted(
        identify_languages(make_documents_df(spark, [(1, "words")]), model)
    ) == [(1, "und", 0)]


def test_held_out_predictions_are_accurate_despite_corrupted_labels(
    spark, medium_dir, tmp_path
):
    docs = jobs.read_table(spark, medium_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out, "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    result = (
        jobs.language_id(spark, str(tmp_path))
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(result) == docs.filter(is_held_out).count()
    assert np.mean([row.lang_pred == row.lang for row in result]) >= 0.99
