"""Language identification tests using synthetic languages, each with its own syllables."""

import random
from itertools import product

import numpy as np
import pytest

from draftlake.errors import TableTooLargeError
from draftlake.llm.language import LanguageModel, viterbi_decode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "sk vor tj ald ek un sja gr".split(),
    "south": "ma lia to ne zio ra bel cu".split(),
    "east": "да жи ко ру ны ле вя шо".split(),
    "isle": "か の 山 川 み て 日 ろ".split(),
}


def generate_text(language, num_words, seed=0):
    return random_text(random.Random(seed), num_words, SYLLABLES[language])


def corpus(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def predict_languages(spark, model, texts, **options):
    predictions_df = documents(spark, texts).withColumn(
        "found", model.identify("text", **options)
    )
    return [row.found for row in predictions_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 300, seed), language)
        for language in SYLLABLES
        for seed in (7, 8, 8)
    ]
    rows += [(text, "north") for text in EDGE_CASE_TEXTS] + [
        (generate_text("east", 900), None)
    ]
    return LanguageModel.fit(with_conflicting_columns(corpus(spark, rows)))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 6, 1, 6, 5])
    scores = rng.normal(0, 2, (lengths.sum(), 3)).astype(np.float32)
    scores[::4, 1] = -np.inf
    offsets = np.cumsum(lengths)[:-1]
    for decoded, emissions in zip(
        np.split(viterbi_decode(scores, lengths, 1.5), offsets),
        np.split(scores, offsets),
    ):

        def score_path(path, emissions=emissions):
            return emissions[range(len(path)), path].sum() - 1.5 * np.count_nonzero(
                np.diff(path)
            )

        assert tuple(decoded) == max(
            product(range(3), repeat=len(emissions)), key=score_path
        )


def test_identifies_language_of_unseen_texts(spark, model):
    predictions = predict_languages(
        spark, model, [generate_text(language, 12).upper() for language in SYLLABLES]
    )
    assert [prediction.lang for prediction in predictions] == [*SYLLABLES]
    assert all(
        0.99 < prediction.score <= 1 and len(prediction.spans) == 1
        for prediction in predictions
    )


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_text("north", 10),
        generate_text("south", 40),
        generate_text("east", 1),
    ]
    text = "😀 " + " -- ".join(parts) + "."
    (prediction,) = predict_languages(spark, model, [text])
    assert [text[span.start : span.end] for span in prediction.spans] == parts
    assert [span.lang for span in prediction.spans] == ["north", "south", "east"]
    letter_counts = [len(part.replace(" ", "")) for part in parts]
    assert prediction.lang == "south" and prediction.score == pytest.approx(
        letter_counts[1] / sum(letter_counts)
    )


def test_switch_penalty_prevents_split_on_single_foreign_word(spark, model):
    text = " ".join(
        [
            generate_text("north", 8),
            generate_text("south", 1),
            generate_text("north", 8),
        ]
    )
    assert len(predict_languages(spark, model, [text])[0].spans) == 1
    assert (
        len(predict_languages(spark, model, [text], switch_penalty=0.5)[0].spans) == 3
    )


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [f"{generate_text('north', 20_000)} {generate_text('south', 30_000)}"],
    )
    assert prediction.lang == "south" and len(prediction.spans) == 2


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "\N{COMBINING ACUTE ACCENT}"] * 2
    assert predict_languages(spark, model, texts) == [("und", 0.0, [])] * len(texts)
    assert predict_languages(spark, model, []) == []


def test_unknown_script_tie_resolves_to_first_language(spark, model):
    (prediction,) = predict_languages(spark, model, ["αβγ δεζ"])
    assert (prediction.lang, prediction.score) == ("east", 0.25)


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    assert predict_languages(spark, LanguageModel.fit(corpus(spark, [])), ["a"]) == [
        ("und", 0.0, [])
    ]


def test_fit_raises_when_max_languages_exceeded(spark):
    with pytest.raises(TableTooLargeError):
        LanguageModel.fit(corpus(spark, [("a", "x"), ("b", "y")]), max_languages=1)
