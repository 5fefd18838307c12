from __future__ import annotations

import pytest

from cardwatch.llm.language import fit_language_model
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.tables import make_df

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra se po",
    "bb": "sch en ung ich ber auf ein keit",
    "cc": "на то ли вы ско пре ду ше",
}


def make_labelled_df(spark, rows):
    return make_df(spark, "text STRING, lang STRING", rows)


@pytest.fixture(scope="module")
def training():
    rows = [
        (generate_text(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    return [
        *rows,
        *rows[60:61] * 200,
        (None, "dd"),
        ("12 34", "dd"),
        ("unlabelled", None),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(make_labelled_df(spark, training))


def predict_languages(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_language_of_unseen_texts(spark, model):
    expected = [*SYLLABLES] * 20
    texts = [
        generate_text(-n, 10 + 20 * n, SYLLABLES[lang]).upper()
        for n, lang in enumerate(expected, 1)
    ]
    assert [
        prediction.lang for prediction in predict_languages(spark, model, texts)
    ] == expected


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(-1, 3000, SYLLABLES['aa'])} {generate_text(-2, 9000, SYLLABLES['cc'])}"
    assert predict_languages(spark, model, [text])[0].lang == "cc"


def test_low_margin_is_undetermined_and_ties_break_by_language_frequency(spark, model):
    (prediction,) = predict_languages(spark, model, ["日本語のような文字だけです"])
    assert tuple(prediction) == ("und", "bb", 0.0, pytest.approx(1 / 3))


def test_edge_case_texts_have_nearest_language_iff_they_contain_letters(spark, model):
    texts = [*(text for _, text in make_edge_case_rows()), "12, 34!"]
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        assert (prediction.nearest in SYLLABLES) == any(map(str.isalpha, text or ""))
        assert 0 <= prediction.score <= 1


def test_dictionaries_are_bounded_and_independent_of_row_order(spark, training, model):
    assert list(model.dictionaries) == ["bb", "aa", "cc"]
    assert (
        fit_language_model(make_labelled_df(spark, training[::-1]).repartition(3))
        == model
    )
    small_model = fit_language_model(
        make_labelled_df(spark, training), excerpts=4, excerpt_chars=20
    )
    assert len(small_model.dictionaries["aa"]) <= 4 * 22


@pytest.mark.parametrize(("rows", "answer"), [([], "und"), ([("a", "aa")], "aa")])
def test_handles_fewer_than_two_training_languages(spark, rows, answer):
    assert (
        predict_languages(
            spark, fit_language_model(make_labelled_df(spark, rows)), ["text"]
        )[0].lang
        == answer
    )


def test_raises_when_max_languages_is_exceeded(spark, training):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(make_labelled_df(spark, training), max_languages=2)
