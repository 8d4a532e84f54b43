"""Test language identification against a dict-based reference implementation and on held-out data."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from offerrank.llm.jobs import document_languages, read_table
from offerrank.llm.language import LanguageModel, LanguageSettings, filter_by_language
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_words,
    add_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples

SETTINGS = LanguageSettings(longest_gram=3, min_share=0.002)


def features(word: str, size: int) -> list[str]:
    return (
        [f" {word} "[start : start + size] for start in range(len(word) + 3 - size)]
        if size
        else [word]
    )


def extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def predict_reference_language(training: list[tuple], text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    log_probs = defaultdict(dict)
    for _, example, lang in training:
        for size in range(4):
            counts[lang, size].update(
                feature
                for word in extract_words(example)
                for feature in features(word, size)
            )
    for (lang, size), feature_counts in counts.items():
        for feature, count in feature_counts.items():
            if count / feature_counts.total() >= SETTINGS.min_share:
                log_probs[size, feature][lang] = math.log10(
                    count / feature_counts.total()
                )

    def score_word(word: str, lang: str) -> float:
        fallback_score = math.log10(SETTINGS.min_share / 10)
        for size in (0, 3, 2, 1):
            if matches := [
                log_probs[size, feature]
                for feature in features(word, size)
                if (size, feature) in log_probs
            ]:
                return fmean(scores.get(lang, fallback_score) for scores in matches)
        return fallback_score

    likelihoods = {
        lang: 10 ** fmean(score_word(word, lang) for word in extract_words(text))
        for lang in SYLLABLES
    }
    return max(likelihoods, key=likelihoods.get), max(likelihoods.values()) / sum(
        likelihoods.values()
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (1, " ".join(generate_words(rng, 40, lang)).title(), lang)
        for lang in SYLLABLES
        for _ in range(25)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    invalid_rows = [
        (2, None, "aa"),
        (3, "kato kato", None),
        (4, "123", "dd"),
        (5, "", "dd"),
    ]
    return LanguageModel.train(
        add_conflicting_columns(make_documents(spark, training + invalid_rows)),
        SETTINGS,
    )


def collect_predictions(spark, model: LanguageModel, texts: list) -> list[tuple]:
    predictions_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.predict().alias("guess")
    )
    return [
        row[1:]
        for row in sorted(collect_tuples(predictions_df.select("doc_id", "guess.*")))
    ]


def test_predictions_match_reference_for_known_unseen_and_mixed_words(
    spark, model, training
):
    rng = random.Random(1)
    texts = [
        " ".join(generate_words(rng, 5, primary) + generate_words(rng, 2, secondary))
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    texts += ["KA-ki, 42 ko!", "kakikotatitona", "xyzk", "üqü ωω"]
    expected = [predict_reference_language(training, text) for text in texts]
    assert collect_predictions(spark, model, texts) == [
        (lang, pytest.approx(score, rel=1e-5)) for lang, score in expected
    ]


def test_handles_non_alphabetic_texts_ties_and_long_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        "ω",
        "ka " * 100_000 + "да " * 400_000,
        "kato" * 400_000,
    ]
    predictions = collect_predictions(spark, model, texts)
    assert predictions[:3] == [("und", 0)] * 3 and predictions[3][0] in SYLLABLES
    assert [lang for lang, _ in predictions[4:]] == ["cc", "aa"]
    tied_model = LanguageModel.train(
        make_documents(spark, [(1, "kato", "zz"), (2, "kato", "yy")])
    )
    assert collect_predictions(spark, tied_model, ["kato"]) == [("yy", 0.5)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(f"{tmp_path}/languages.npz")
    loaded = LanguageModel.load(f"{tmp_path}/languages.npz")
    texts = [None, "kato ber", "kakikotatitona", "да ну"]
    assert collect_predictions(spark, loaded, texts) == collect_predictions(
        spark, model, texts
    )


def test_filter_preserves_matching_rows_and_evaluates_udf_once(spark, model):
    rows = [
        (None, "kato nima"),
        (None, "kato nima"),
        (2, "да ну"),
        (3, None),
        (4, "ka ber да"),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    filtered_df = filter_by_language(
        docs_df, model, min_score=0.6, languages=["aa", "bb"]
    )
    assert collect_tuples(filtered_df) == collect_tuples(
        docs_df.where("doc_id IS NULL")
    )
    assert get_executed_plan(filtered_df).count("scored(") == 1


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.train(make_documents(spark, []))
    assert (
        collect_predictions(spark, model, ["kato"]) == [("und", 0)]
        and collect_predictions(spark, model, []) == []
    )


def test_rejects_model_too_large_to_broadcast(spark, training):
    with pytest.raises(ValueError, match="min_share"):
        LanguageModel.train(
            make_documents(spark, training), LanguageSettings(max_entries=10)
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions_df = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    is_correct = [
        lang == predicted
        for lang, predicted in collect_tuples(
            predictions_df.where("held_out").select("lang", "lang_pred")
        )
    ]
    assert len(is_correct) > 150 and fmean(is_correct) > 0.97
