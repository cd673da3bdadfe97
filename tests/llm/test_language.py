import math
from collections import Counter

import pytest

from remitlens.llm import language
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    make_edge_case_rows,
    generate_prose,
    records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_prose(n, 60, lang), lang) for n in range(30) for lang in SYLLABLES
    ]
    return language.train(
        with_conflicting_columns(make_df(spark, rows + make_edge_case_rows()))
    )


def test_detects_language_of_held_out_texts(spark, model):
    rows = [
        (n, generate_prose(f"new{n}", 6, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 50)
    ]
    actual = records(
        language.detect_language(make_df(spark, rows).drop("lang", "source"), model)
    )
    assert {row["doc_id"]: row["lang_pred"] for row in actual} == {
        n: lang for n, _, lang in rows
    }


def test_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        text = f" {text.lower()} "
        return Counter(
            text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)
        )

    rows = [(1, "abab", "x"), (2, "Ba", "x"), (3, "bcc", "y")]
    counts = {"x": count_ngrams("abab") + count_ngrams("Ba"), "y": count_ngrams("bcc")}
    vocabulary = set(counts["x"] + counts["y"])
    joint_probs = {
        lang: prior
        * math.prod(
            (
                (counts[lang][ngram] + 0.5)
                / (counts[lang].total() + 0.5 * len(vocabulary))
            )
            ** n
            for ngram, n in count_ngrams("abcz").items()
            if ngram in vocabulary
        )
        for lang, prior in {"x": 2 / 3, "y": 1 / 3}.items()
    }
    classifier = language.train(
        make_df(spark, rows), language.NgramHasher(2, 20), smoothing=0.5
    )
    predictions, scores = classifier.predict(["cab", "abcz", "c"])
    assert predictions[1] == max(joint_probs, key=joint_probs.get)
    assert scores[1] == pytest.approx(
        max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-5
    )


def test_score_is_independent_of_block_boundaries(model):
    expected = model.predict(["an ein"])[1][0]
    for length in range(32_758, 32_768):
        assert model.predict(["x" * length, "an ein"])[1][1] == pytest.approx(
            expected, rel=1e-12
        )


def test_prediction_uses_full_text(model):
    assert (
        model.predict(
            [generate_prose(1, 3000, "en") + generate_prose(1, 30_000, "de")]
        )[0][0]
        == "de"
    )


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 34 = 46 😀")]
    actual = records(
        language.detect_language(with_conflicting_columns(make_df(spark, rows)), model)
    )
    assert len(actual) == len(rows)
    undetermined = {
        row["doc_id"]: row["score"] for row in actual if row["lang_pred"] == "und"
    }
    assert undetermined == dict.fromkeys([1, 9001, 9002, 9003, None], 0.0)
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = language.train(make_df(spark, [(1, "same", "b"), (2, "same", "a")]))
    assert [output[0] for output in tied_model.predict(["same"])] == ["a", 0.5]
    docs_df = make_df(spark, [(1, "text", None)])
    assert (
        language.detect_language(docs_df, language.train(docs_df)).first().lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        language.train(
            make_df(spark, [(n, "a", str(n)) for n in range(3)]),
            language.NgramHasher(1, 24),
        )
