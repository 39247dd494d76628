"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and each codeword bit is predicted by a logistic classifier on
hashed character n-grams (Dietterich and Bakiri, 1995). The predicted language is the one whose
codeword has the lowest loss, with each bit weighted by its reliability for that language (Escalera,
Pujol and Radeva, "Loss-weighted decoding", 2008). This makes predictions robust to a few bit errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloft.llm import characters, tasks

UNDETERMINED = "und"
PREDICTION_TYPE = (
    "STRUCT<lang: STRING, score: DOUBLE, ambiguous: BOOLEAN, rejected: BOOLEAN>"
)

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
MAX_LANGUAGES = 1_000
MAX_EXHAUSTIVE_CODE_LENGTH = 31
EPOCHS = 3
LEARNING_RATE = 0.5
# Short texts are the hardest to classify, so augment each sample with excerpts of these lengths.
EXCERPT_WORDS = (2, 5, 15)

# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier built from one binary classifier per codeword bit.

    ``codewords`` and ``reliability`` have one row per language. All arrays have one column per bit.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, sample_rows: int = 4_000) -> LanguageModel:
        """Train on ``text`` and ``lang`` from at most ``sample_rows`` rows, stratified by language.

        Rows are sampled by a hash of the text, so the sample does not depend on row order or
        partitioning, and duplicates count once. Rows with no label or no letters are skipped.
        """
        examples = tasks.map_texts(
            _sample(labelled, sample_rows),
            _build_examples,
            "lang STRING, draw BIGINT, places BINARY, values BINARY",
        )
        schema = "languages ARRAY<STRING>, weights BINARY, reliability BINARY"
        model_rows = tasks.map_partitions(
            examples.repartition(1), _fit_model, schema
        ).collect()
        languages, weights, reliability = (
            model_rows[0] if model_rows else ([], b"", b"")
        )
        codebook = codewords(len(languages))
        weights = np.frombuffer(weights, np.float32).reshape(
            1 << FEATURE_BITS, codebook.shape[1]
        )
        return cls(
            tuple(languages),
            codebook,
            weights,
            np.frombuffer(reliability).reshape(codebook.shape),
        )

    def guess(
        self, spark: SparkSession, text: Column, min_margin: float = 0.1
    ) -> Column:
        """Predict a struct of ``lang``, ``score`` (0 to 1), ``ambiguous`` and ``rejected``.

        A prediction is ambiguous if the top two scores differ by less than ``min_margin``. It is
        rejected if it is ambiguous, or if the text is null or has no letters; such texts get
        ``und`` with a score of 0. A model fitted without training data also predicts ``und``, but
        never rejects a text that contains a letter.

        The prediction uses the full text, without truncation, and no other column.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [
                self._guess(text, min_margin) for text in characters.decode_texts(texts)
            ]
            fields = [pa.array(field) for field in zip(*predictions)]
            return pa.StructArray.from_arrays(
                fields, ["lang", "score", "ambiguous", "rejected"]
            )

        return tasks.make_text_udf(spark, predict_batch, PREDICTION_TYPE)(
            text.cast("string")
        )

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' ``logits`` into per-language scores that sum to 1."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * logits)).sum(
            axis=1
        )
        # Two codewords differ in about half their bits, so twice the mean loss is a log-odds.
        scores = np.exp(2 * (losses.min() - losses))
        return scores / scores.sum()

    def _guess(self, text: str, min_margin: float) -> tuple[str, float, bool, bool]:
        indices, values = ngram_features(text)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0, False, not len(indices)
        scores = self.decode(values @ self.weights.take(indices, axis=0))
        *_, runner_up, best = 0.0, *sorted(scores.tolist())
        is_ambiguous = best - runner_up < min_margin
        return self.languages[scores.argmax()], best, is_ambiguous, is_ambiguous


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse indices and values for the hashed character n-grams of the lowercased words.

    The values are the square roots of the n-gram counts, scaled to unit L2 norm.
    """
    code_points = characters.code_points(f" {text} ")
    char_classes = characters.classes().take(code_points)
    if char_classes.max() < characters.LETTER:
        return np.empty(0, np.uint16), np.empty(0, np.float32)
    in_word = char_classes >= characters.MARK
    letters = np.where(
        in_word, characters.lower_case().take(code_points), np.uint32(ord(" "))
    )
    letters = letters[in_word | np.append(True, in_word[:-1])]
    ngram_hashes = [letters * _HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefixes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            ((prefixes ^ prefixes >> 15) + letters[length:]) * _HASH_MULTIPLIER
        )
    indices, counts = np.unique(
        np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS, return_counts=True
    )
    return indices.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)


def codewords(n_languages: int) -> np.ndarray:
    """Build a codebook with one row of 1 and -1 per language, well separated in Hamming distance.

    For few languages, use an exhaustive code with one bit per binary split. Otherwise, pick the
    best of several random codes of ``ceil(10 * log2(n_languages))`` bits.
    """
    n_splits = (1 << max(n_languages - 1, 0)) - 1
    if n_splits <= MAX_EXHAUSTIVE_CODE_LENGTH:
        return 1 - 2 * (
            np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1
        )
    rng = np.random.default_rng(0)
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced_code = np.tile(1 - 2 * (np.arange(n_languages)[:, None] % 2), n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _sample(labelled: DataFrame, sample_rows: int) -> DataFrame:
    valid_rows = (
        labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text"))
    )
    counts = valid_rows.groupBy("lang").agg(
        F.approx_count_distinct("draw").alias("texts")
    )
    counts = counts.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > min(MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"more languages than {MAX_LANGUAGES}, or than rows in the sample"
        )
    if not counts:
        return valid_rows
    quota = sample_rows // len(counts)
    n_texts = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col("lang")
    ]
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    # Prefilter to about twice the quota to avoid sorting all rows of a language.
    return (
        valid_rows.filter(F.col("draw") / 2.0**64 + 0.5 <= 2 * quota / n_texts)
        .dropDuplicates(["lang", "draw"])
        .withColumn("place", row_number)
        .filter(F.col("place") <= quota)
    )


def _build_examples(sample: pa.RecordBatch) -> pa.RecordBatch:
    features = []
    for text, text_hash in zip(
        characters.decode_texts(sample["text"]), sample["draw"].to_pylist()
    ):
        words = text.split()
        features.append(ngram_features(text))
        for length in EXCERPT_WORDS:
            start = text_hash // length % max(len(words) - length + 1, 1)
            features.append(ngram_features(" ".join(words[start : start + length])))
    row_indices = np.repeat(np.arange(len(sample)), 1 + len(EXCERPT_WORDS))
    return (
        sample.select(["lang", "draw"])
        .take(row_indices)
        .append_column("places", tasks.pack_arrays(indices for indices, _ in features))
        .append_column(
            "values",
            tasks.pack_arrays(values.astype(np.float16) for _, values in features),
        )
    )


def _fit_model(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a model on all examples and yield it as one row. Yield nothing for empty input."""
    examples = sorted(
        tuple(row.values()) for batch in batches for row in batch.to_pylist()
    )
    if not examples:
        return
    label_names = np.array([lang for lang, *_ in examples], object)
    languages, labels = np.unique(label_names, return_inverse=True)
    features = [
        (np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float16))
        for *_, indices, values in examples
    ]
    weights, reliability = _train_classifiers(
        features, labels, codewords(len(languages))
    )
    model = {
        "weights": tasks.pack_arrays([weights]),
        "reliability": tasks.pack_arrays([reliability]),
    }
    yield pa.record_batch({"languages": [languages.tolist()], **model})


def _train_classifiers(
    features: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    codebook: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Train all bit classifiers with AdaGrad and return their weights and reliability.

    Reliability is based on accuracy in the first epoch, when each example is still unseen.
    """
    weights = np.zeros((1 << FEATURE_BITS, codebook.shape[1]), np.float32)
    sum_sq_grads = np.full_like(weights, 1e-4)
    n_correct = np.ones(codebook.shape)
    targets = codebook.astype(np.float32)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(labels)):
            indices, values = features[i]
            indices = indices.astype(np.intp)
            values = values.astype(np.float32)
            active_weights = weights.take(indices, axis=0)
            target = targets[labels[i]]
            margins = target * (values @ active_weights)
            if epoch == 0:
                n_correct[labels[i]] += margins > 0
            neg_grad = np.outer(values, target * np.exp(-np.logaddexp(0, margins)))
            sum_sq_grads[indices] = sum_sq = (
                sum_sq_grads.take(indices, axis=0) + neg_grad * neg_grad
            )
            weights[indices] = active_weights + LEARNING_RATE * neg_grad / np.sqrt(
                sum_sq
            )
    return weights, n_correct / n_correct.sum(axis=1, keepdims=True)
