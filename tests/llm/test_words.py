import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloft.llm import arrays
from tallyloft.llm.words import Words, normalize_whitespace, word_count
from tests.llm import brute_force
from tests.support import collect_tuples

texts = st.none() | st.text(
    st.sampled_from("ab\x00é🎁\x1c\xa0\x85 \t\n\x0b\x0c\r"), max_size=60
)
fast_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(st.lists(texts, max_size=6))
def test_word_hashes_match_iff_words_are_equal(batch):
    words = Words.of(pa.array(batch, pa.string()))
    expected = [word for text in batch for word in brute_force.words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(brute_force.words(text)) for text in batch]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hash_depends_on_all_bytes_and_their_order():
    long_words = [
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 999,
        "a" * 998 + "b",
    ]
    assert len(set(Words.of(pa.array(long_words)).hashes().tolist())) == len(long_words)


@fast_settings
@given(st.lists(st.integers(0, 2), max_size=70), st.integers(1, 50))
def test_sliding_window_hashes_and_minima_for_any_width(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    hashes = arrays.window_hashes(np.array(values, np.uint64), width).tolist()
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))
    assert arrays.window_minima(np.array(values), width).tolist() == list(
        map(min, windows)
    )


def test_spark_word_splitting_matches_brute_force(frame):
    inputs = [None, "", " \n", "a", " a\tb  c \r\nd\x0b\x0ce ", "a\xa0b\x1cc d\x85e"]
    actual_df = frame("text STRING", zip(inputs)).select(
        word_count(F.col("text")),
        F.coalesce(normalize_whitespace(F.col("text")), F.lit("")),
    )
    expected = map(brute_force.words, inputs)
    assert collect_tuples(actual_df) == [
        (len(words), " ".join(words)) for words in expected
    ]
