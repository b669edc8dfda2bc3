"""Tests for the quality classifier and the language filter on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from dockledger.llm import quality
from dockledger.llm.language import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
)
from dockledger.llm.quality_features import text_features
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import frame, collect_rows

# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: f"{text[:25]}\n" * 30,
]


def test_estimates_prior_and_rejects_unseen_low_quality_text(spark):
    def build_features(doc_ids):
        texts = {
            n: CORRUPTIONS[n % 4](generate_text(n)) if n % 10 < 3 else generate_text(n)
            for n in doc_ids
        }
        return documents(spark, texts).withColumn(
            "features", quality.extract_features("text")
        )

    model = quality.fit_quality_model(
        build_features(range(1005, 4005, 10)), build_features(range(600))
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)
    scores = collect_rows(
        build_features(range(5000, 5200)).select("doc_id", model.score("features"))
    )
    assert all((score >= 0.5) == (doc_id % 10 >= 3) for doc_id, score in scores)


def test_weights_stay_bounded_when_prior_is_overestimated(spark):
    texts = {
        n: CORRUPTIONS[0](generate_text(n)) if n % 2 else generate_text(n)
        for n in range(60)
    }
    df = documents(spark, texts).withColumn(
        "features", quality.extract_features("text")
    )
    model = quality.fit_quality_model(df.filter("doc_id % 2 = 0"), df, prior=0.9)
    assert np.linalg.norm(model.weights) < 20


def test_scores_are_neutral_without_trusted_documents(spark):
    df = documents(spark, {1: generate_text(1), 2: None})
    assert collect_rows(quality.score_documents(df, df.limit(0)), "score") == [
        (0.5,),
        (0.5,),
    ]


def test_features_are_independent_of_batching():
    texts = [
        None,
        "",
        "a",
        generate_text(1),
        "\n\n",
        generate_text(2, 40_000),
        "😀 ½ 中文。",
        "b b",
        "",
    ]
    batched = text_features(pa.array(texts))
    per_row = np.vstack(
        [text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert (
        np.array_equal(batched, per_row) and batched.min() >= 0 and batched.max() <= 1
    )


def test_identifies_languages_despite_mixed_language_training_text(spark):
    train_rows = [
        (generate_text(n, 60, lang) + generate_text(n, 3), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    train_rows += [(generate_text(0), None), (None, "aa"), ("12 34", "digits")]
    model = fit_language_filter(frame(spark, "text string, lang string", train_rows))
    assert set(model.languages) == set(SYLLABLES)
    test_rows = [
        (generate_text(-n, n, lang).upper(), lang)
        for lang in SYLLABLES
        for n in (4, 50, 30_000)
    ]
    test_rows += [(None, "und"), ("", "und"), ("12 ?!", "und")]
    predictions = identify_languages(
        frame(spark, "text string, truth string", test_rows), model
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for _, lang in test_rows]
    assert all(0.4 < row.score <= 1 for row in predictions[:9])
    assert all(not row.score for row in predictions[9:])


def test_corrects_for_false_positives_with_many_languages():
    rng = np.random.default_rng(5)
    ngram_hashes = [
        rng.integers(2**63, size=size, dtype=np.uint64) for size in [4090] + [50] * 10
    ]
    model = LanguageFilter.of(tuple("abcdefghijk"), (4,), ngram_hashes)
    shares, _ = model.shares(
        pa.array(["".join(map(chr, rng.integers(97, 123, 200_000)))])
    )
    assert (
        model.false_positives[0] > 0.025
        and shares.shape == (1, 11)
        and shares.max() < 0.003
    )
