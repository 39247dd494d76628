"""Language identification tests. The two toy languages here are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloft.llm import language, queries
from tallyloft.llm.language import LanguageModel, codewords
from tests.support import assert_rows, collect_tuples

SYLLABLES = {"ka": ["ka", "ki", "ku", "ta", "to"], "ло": ["ло", "ми", "ре", "на"]}


def generate_text(lang, num_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(documents):
    rows = [
        (n, generate_text(lang, 20, n), lang) for lang in SYLLABLES for n in range(40)
    ]
    return documents(
        [*rows, *rows[:9], (1, None, "xx"), (2, "123", "yy"), (3, "kaki", None)]
    )


def test_classifies_held_out_sample_documents(spark, sample_dir, sample_docs):
    predictions = {
        row.doc_id: row for row in queries.language_id(spark, sample_dir).collect()
    }
    held_out = [
        doc for doc in sample_docs if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        d["doc_id"] for d in held_out
    }
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    assert np.mean([row.ambiguous for row in predictions.values()]) < 0.01
    assert all(0 <= row.score <= 1 for row in predictions.values())


@pytest.mark.parametrize(("languages", "corrected"), [(4, 1), (6, 7), (7, 4), (60, 7)])
def test_decode_corrects_bit_errors(languages, corrected):
    codebook = codewords(languages)
    rng = np.random.default_rng(0)
    model = LanguageModel(
        (), codebook, None, np.full(codebook.shape, 1 / codebook.shape[1])
    )
    for label, codeword in enumerate(codebook):
        outputs = 3.0 * codeword
        outputs[rng.choice(len(codeword), corrected, replace=False)] *= -1
        assert model.decode(outputs).argmax() == label


def test_decode_downweights_unreliable_bits():
    codebook = np.array([[1, 1], [-1, -1]])
    outputs = np.array([2.0, -2.0])
    for reliability, expected_label in (([0.9, 0.1], 0), ([0.1, 0.9], 1)):
        model = LanguageModel((), codebook, None, np.array([reliability] * 2))
        assert model.decode(outputs).argmax() == expected_label


def test_tie_is_flagged_as_ambiguous(spark, frame):
    zero_weights = np.zeros((1 << language.FEATURE_BITS, 1), np.float32)
    model = LanguageModel(("a", "b"), codewords(2), zero_weights, np.ones((2, 1)))
    result_df = frame("text STRING", [("word",)]).select(
        model.guess(spark, F.col("text")).alias("g")
    )
    assert_rows(result_df.select("g.*"), [("a", 0.5, True, True)])


def test_training_sample_is_bounded_and_independent_of_partitioning(labelled):
    sample_df, repartitioned_df = (
        language._sample(df, 20) for df in (labelled, labelled.repartition(7))
    )
    assert_rows(sample_df.groupBy("lang").count(), [("ka", 10), ("ло", 10)])
    assert_rows(sample_df, collect_tuples(repartitioned_df))


def test_edge_case_rows(spark, documents, labelled):
    mostly_cyrillic = (
        f"{generate_text('ka', 2_000, 1)} {generate_text('ло', 200_000, 1)}"
    )
    texts = [None, "", "12 + ½ = ?", "KITO!", "KITO!", "РЕМИ", mostly_cyrillic]
    model = LanguageModel.fit(labelled)
    assert model.languages == ("ka", "ло")
    docs_df = documents((None, text, "misleading") for text in texts)
    predictions = collect_tuples(
        docs_df.select(model.guess(spark, F.col("text")).alias("guess")).select(
            "guess.*"
        )
    )
    assert predictions[:3] == [("und", 0.0, False, True)] * 3
    assert [(lang, rejected) for lang, _, _, rejected in predictions[3:]] == [
        (lang, False) for lang in ("ka", "ka", "ло", "ло")
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0, False, False)),
        ([(1, "kaki", "ka")], ("ka", 1.0, False, False)),
    ],
)
def test_fewer_than_two_languages(spark, documents, rows, expected):
    prediction_col = (
        LanguageModel.fit(documents(rows)).guess(spark, F.col("text")).alias("guess")
    )
    assert_rows(
        documents([(1, "word")]).select(prediction_col).select("guess.*"), [expected]
    )
    assert_rows(documents([]).select(prediction_col), [])
