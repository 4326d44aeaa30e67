from itertools import combinations
from random import Random
from zlib import crc32

import numpy as np
import pytest

from slopewise.llm import jobs
from slopewise.llm.languages import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from slopewise.sources.tables import read_table
from tests.llm.made_up import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
RESULT_COLUMNS = ("lang_pred", "score", "ambiguous", "rejected")

# Synthetic languages with disjoint alphabets.
ALPHABETS = {
    "aa": "abcde",
    "bb": "fghij",
    "cc": "клмно",
    "dd": "αβγδε",
    "ee": "山川日月火",
}
ALPHABETS |= {"ff": "pqrst", "gg": "uvwxy", "hh": "àéîöü"}


def generate_language_text(language: str, count: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(count)
    )


def make_examples(languages, count: int = 30) -> list[tuple[str, str]]:
    return [
        (generate_language_text(lang, 20, seed), lang)
        for lang in languages
        for seed in range(1, count + 1)
    ]


@pytest.mark.parametrize("count", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(count):
    codebook = codewords(count)
    min_distance = min((a != b).sum() for a, b in combinations(codebook, 2))
    model = LanguageModel(range(count), codebook, np.ones_like(codebook), np.zeros(0))
    assert min_distance >= max(4, codebook.shape[1] // 4)
    for language, codeword in enumerate(codebook):
        margins = codeword.copy()
        margins[
            Random(language).sample(range(len(codeword)), (min_distance - 1) // 2)
        ] *= -1
        assert model.decode(margins)[0] == language


def test_decoding_downweights_unreliable_bits():
    codebook = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([1.0, -1.0])
    uniform_weights = np.full((2, 2), 0.5)
    skewed_weights = np.array([[0.1, 0.9], [0.1, 0.9]])
    assert LanguageModel("ab", codebook, uniform_weights, np.zeros(0)).decode(
        margins
    ) == ("a", 0)
    assert (
        LanguageModel("ab", codebook, skewed_weights, np.zeros(0)).decode(margins)[0]
        == "b"
    )


def test_classifies_full_text_and_flags_unknown_languages_as_ambiguous(frame):
    invalid_examples = [
        (None, "aa"),
        ("123", "zz"),
        (generate_language_text("aa", 9), None),
    ]
    model = train_language_model(
        frame(LABELLED_SCHEMA, make_examples(ALPHABETS) + invalid_examples)
    )
    expected = {
        generate_language_text(lang, 3): (lang, False, False) for lang in ALPHABETS
    }
    expected[
        f"{generate_language_text('aa', 2_000)} {generate_language_text('bb', 200_000)}"
    ] = ("bb", False, False)
    expected |= dict.fromkeys([None, "", "12 ½ ?! 😀"], ("und", False, True))

    docs_df = add_conflicting_columns(
        frame("text string", zip([*expected, None, "ขอบคุณ"])), *RESULT_COLUMNS
    )
    *known, unknown = check_and_drop_conflicting_columns(
        identify_languages(docs_df, model), *RESULT_COLUMNS
    )
    assert model.languages == sorted(ALPHABETS) and len(known) == len(expected) + 1
    assert {
        row.text: (row.lang_pred, row.ambiguous, row.rejected) for row in known
    } == expected
    assert unknown.ambiguous and unknown.rejected and unknown.lang_pred in ALPHABETS
    assert all(0 <= row.score <= 1 for row in known)


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(frame):
    rows = make_examples(["aa", "bb"], 200)
    model, reordered_model, larger_sample_model = (
        train_language_model(frame(LABELLED_SCHEMA, examples), max_documents=limit)
        for examples, limit in [
            (rows, 10),
            (rows[::-1] + rows[:1] * 500, 11),
            (rows, 12),
        ]
    )
    assert (model.weights == reordered_model.weights).all() and (
        model.weights != larger_sample_model.weights
    ).any()


@pytest.mark.parametrize(
    ("languages", "result"), [([], ("und", 0)), (["aa"], ("aa", 1))]
)
def test_words_are_not_rejected_with_fewer_than_two_languages(frame, languages, result):
    model = train_language_model(frame(LABELLED_SCHEMA, make_examples(languages)))
    [row] = identify_languages(frame("text string", [("word",)]), model).collect()
    assert row[1:] == (*result, False, False)
    assert identify_languages(frame("text string", []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = (
        jobs.document_languages(spark, sample_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
    assert np.mean([row.ambiguous for row in rows]) < 0.01
