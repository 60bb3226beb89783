"""Test language identification on held-out texts in synthetic languages."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, sort_rows, create_documents_df, table
from tillhouse.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
)

# The first two languages share an alphabet, so only longer n-grams distinguish them.
SYLLABLES = {
    "aa": "kat mel sor tin pud",
    "bb": "tak lem ros nit dup",
    "cc": "шо жу ли вэ",
    "rare": "qua zzy fjo xe",
}
SCHEMA = "lang string, text string"


def generate_sentence(language, seed):
    rng = Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    lengths = (rng.randint(1, 3) for _ in range(3 + seed % 40))
    words = ("".join(rng.choices(syllables, k=length)) for length in lengths)
    return " ".join(words)


def training_rows():
    counts = {"aa": 600, "bb": 80, "cc": 80, "rare": 6}
    rows = [
        (lang, generate_sentence(lang, seed))
        for lang, count in counts.items()
        for seed in range(count)
    ]
    return (
        rows + [rows[0]] * 300 + [(None, "kat"), ("digits", "123"), ("nothing", None)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, training_rows(), SCHEMA), per_language=100, landmarks=48
    )


def test_predicts_language_of_held_out_texts(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    texts = [generate_sentence(lang, 1_000 + seed) for seed, lang in enumerate(labels)]
    actual = collect_by_id(identify_language(create_documents_df(spark, texts), model))
    assert model.languages == tuple(SYLLABLES)
    assert (
        np.mean([actual[n].lang_pred == lang for n, lang in enumerate(labels)]) >= 0.98
    )
    assert all(0 < row.score <= 1 for row in actual.values())


def test_model_is_independent_of_row_order(spark, model):
    refitted = fit_language_model(table(spark, training_rows()[::-1], SCHEMA), 100, 48)
    assert np.allclose(refitted.weights, model.weights, atol=1e-4)


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def ngrams(text):
        padded = f" {text} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    def kernel(left, right):
        return (
            len(ngrams(left) & ngrams(right))
            / (len(ngrams(left)) * len(ngrams(right))) ** 0.5
        )

    texts = ["kat mel", "tak lem", "sor kat"]
    query = "kat lem"
    gram_matrix = np.array([[kernel(left, right) for right in texts] for left in texts])
    scores = np.linalg.solve(
        gram_matrix + 0.5 * np.eye(3), [kernel(query, text) for text in texts]
    )
    fitted = fit_language_model(table(spark, list(zip("abc", texts)), SCHEMA))
    row = identify_language(create_documents_df(spark, [query]), fitted).first()
    assert row.lang_pred == "abc"[scores.argmax()]
    assert row.score == pytest.approx(scores.max() / scores.clip(0).sum(), abs=1e-3)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    texts = [None, "", "12 ² _ 😀", "0 " * 200_000 + generate_sentence("cc", 39)]
    actual = collect_by_id(identify_language(create_documents_df(spark, texts), model))
    assert [actual[n][2:] for n in range(3)] == [("und", 0.0)] * 3 and actual[
        3
    ].lang_pred == "cc"


def test_keeps_only_requested_languages_with_null_and_duplicate_ids(spark, model):
    expected = [
        (1, generate_sentence("aa", 20)),
        (1, generate_sentence("aa", 20)),
        (None, generate_sentence("aa", 21)),
    ]
    documents = table(
        spark, [*expected, (1, generate_sentence("bb", 20)), (None, None), (2, "42")]
    )
    filtered_df = filter_by_language(documents, model, ["aa"])
    assert filtered_df.columns == documents.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_keeps_only_languages_seen_in_training(spark, model):
    known_texts = [
        generate_sentence(lang, seed)
        for lang in SYLLABLES
        for seed in range(1_000, 1_040)
    ]
    # Synthetic sentences in unseen languages, plus gibberish.
    unknown_texts = [
        "今天早上我们去公园沿着河边散步了很久。",
        "ذهبنا إلى الحديقة هذا الصباح",
        "Σήμερα το πρωί πήγαμε στο πάρκο.",
        "Hyvää yötä, nähdään huomenna järvellä.",
        "vvkw gwhc hhgv wcvb",
    ]
    filtered_df = filter_by_language(
        create_documents_df(spark, known_texts + unknown_texts), model
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(known_texts)


def test_handles_empty_training_or_prediction_input(spark, model):
    empty_model = fit_language_model(table(spark, [], SCHEMA))
    assert identify_language(create_documents_df(spark, ["kat"]), empty_model).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(table(spark, []), model).isEmpty()


def test_rejects_more_languages_than_landmarks(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_language_model(table(spark, training_rows(), SCHEMA), landmarks=3)
