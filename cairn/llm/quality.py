"""Text quality by positive-unlabelled learning.

Trusted good texts are the only labelled examples; ordinary web text, good and bad mixed,
is the other sample. With the share of good texts in it (the class prior), the risk on bad
texts can be estimated without any: the risk of calling web text bad, less the part that
good texts have in it. The estimate is kept from going below zero, which would be overfit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.text import NOT_SPACE, Words, blocks, fold
from cairn.llm.training import Adam, bounded_sample, sigmoid

# Training is bounded: about this many trusted and as many unlabelled texts.
SAMPLE_TEXTS = 8000
MIN_SCORE = 0.3
HELD_OUT_FOLDS = 5
TRIGRAM_BUCKETS = 256
HIDDEN, STEPS, BATCH, RATE = 16, 1200, 256, 0.003

_CODES = np.random.default_rng(5).integers(0, 2**32, (3, 256), np.uint32)
# Kinds of bytes whose shares are features: capitals, small letters, digits, white space, other ASCII, beyond ASCII.
_KINDS = np.array(
    [
        5 if b >= 0x80 else 0 if chr(b).isupper() else 1 if chr(b).islower() else 2 if chr(b).isdigit() else 3 if chr(b).isspace() else 4
        for b in range(256)
    ]
)
N_FEATURES = TRIGRAM_BUCKETS + 6 + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: trigram frequencies, kinds of characters, and how much words repeat."""
    rows = [np.zeros((0, N_FEATURES), np.float32)]
    for block in blocks(texts, texts):
        words = Words(block, NOT_SPACE)
        n, sizes = len(block), np.diff(words.offsets)
        text = np.repeat(np.arange(n), sizes)
        data = words.data
        trigrams = (_CODES[0][data[:-2]] + _CODES[1][data[1:-1]] + _CODES[2][data[2:]]) >> np.uint32(24)
        inside = text[:-2] == text[2:]
        counts = np.bincount(text[:-2][inside] * TRIGRAM_BUCKETS + trigrams[inside], minlength=n * TRIGRAM_BUCKETS)
        kinds = np.bincount(text * 6 + _KINDS[data], minlength=n * 6).reshape(n, 6)
        hashes = words.hashes()
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])])
        again = np.zeros(len(words), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
        n_words = np.maximum(words.counts, 1)
        rows.append(
            np.column_stack(
                [
                    np.sqrt(counts.reshape(n, TRIGRAM_BUCKETS) / np.maximum(sizes, 1)[:, None]) * 4,
                    kinds / np.maximum(sizes, 1)[:, None] * 4,
                    np.bincount(words.text, again, n) / n_words * 4,
                    distinct / n_words,
                    np.log1p(words.counts) / 8,
                    np.log1p(sizes / n_words) / 2,
                ]
            ).astype(np.float32)
        )
    return np.concatenate(rows)


def _forward(weights: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights["w1"] + weights["b1"])
    return hidden, hidden @ weights["w2"] + weights["b2"]


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights of a small network that minimize the non-negative risk estimate with the logistic loss."""
    rng = np.random.default_rng(seed)
    weights = {
        "w1": rng.normal(0, positive.shape[1] ** -0.5, (positive.shape[1], HIDDEN)).astype(np.float32),
        "b1": np.zeros(HIDDEN, np.float32),
        "w2": np.zeros(HIDDEN, np.float32),
        "b2": np.zeros((), np.float32),
    }
    adam = Adam(weights, RATE)
    trusted = np.arange(2 * BATCH) < BATCH
    for _ in range(STEPS):
        x = np.concatenate([sample[rng.integers(0, len(sample), BATCH)] for sample in (positive, unlabelled)])
        hidden, z = _forward(weights, x)
        good, loss_if_bad = sigmoid(z), np.logaddexp(0, z)
        bad_risk = loss_if_bad[~trusted].mean() - prior * loss_if_bad[trusted].mean()
        # Slopes by z: trusted texts should be called good, and web text bad but for the good part of it.
        as_good = np.where(trusted, prior * (good - 1), 0) / BATCH
        as_bad = np.where(trusted, -prior * good, good) / BATCH
        slope = as_good + as_bad if bad_risk >= 0 else -as_bad
        back = slope[:, None] * weights["w2"] * (1 - hidden**2)
        gradients = {"w1": x.T @ back, "b1": back.sum(0), "w2": hidden.T @ slope, "b2": slope.sum()}
        adam.step({name: gradient + 1e-4 * weights[name] for name, gradient in gradients.items()})
    return weights


def _features_of(rows: DataFrame) -> np.ndarray:
    """The features of a bounded number of rows."""

    def features(texts: pa.Array) -> pa.Array:
        found = text_features(texts)
        return pa.FixedSizeListArray.from_arrays(found.ravel(), N_FEATURES).cast(pa.list_(pa.float32()))

    column = F.arrow_udf(features, "array<float>")
    found = rows.select(column("text").alias("x")).toArrow()
    return found["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)


def learn_quality(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """A model from documents, labels (``doc_id``, ``quality`` 1 or 0) and nothing else.

    The class prior is the share of quality 1 among the labels. Without a good example, or
    without documents, there is no model.
    """
    marks = labels.where("quality IS NOT NULL").select(F.col("doc_id").alias("marked"), "quality")
    counts = marks.agg(F.avg("quality"), F.count("*")).first()
    if not counts[0]:
        return None
    prior = min(counts[0], 1 - 1 / (counts[1] + 1))
    good = F.broadcast(bounded_sample(marks.where("quality = 1"), "marked", SAMPLE_TEXTS))
    positive = _features_of(documents.join(good, F.col("doc_id") == F.col("marked"), "left_semi"))
    unlabelled = _features_of(bounded_sample(documents, "doc_id", SAMPLE_TEXTS))
    return fit_positive_unlabelled(positive, unlabelled, prior) if len(positive) and len(unlabelled) else None


def quality_score(documents: DataFrame, model: dict[str, np.ndarray] | None) -> Column:
    """The probability that a text is good; a null text counts as empty. Without a model every text has 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.ones(len(texts)))
        return pa.array(sigmoid(_forward(shared.value, text_features(texts))[1].astype(np.float64)))

    return F.arrow_udf(score, "double")(documents["text"])


def learned_fold(column: str = "doc_id") -> Column:
    """Whether labels of this row may be learned from."""
    return fold(column, HELD_OUT_FOLDS) != 0


def quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels; the rest is marked ``held_out``."""
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = learn_quality(documents.where(learned_fold()), labels.where(learned_fold()))
    return documents.select(
        "doc_id", (~learned_fold()).alias("held_out"), quality_score(documents, model).alias("score")
    ).withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
