"""Toxic text: a bidirectional gated recurrent network with attention over overlapping windows of words.

A word enters as several numbers: how much more often toxic documents have the word, and
how much more often they have words with the same first characters, so that unseen forms
are known by their stem. The network reads a window both ways, and attention weighs its words. A document is scored by its
worst window and by how many windows are bad, since a single such word can be chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.text import ALPHANUMERIC, Words, blocks, fold, mix, span_hashes
from cairn.llm.training import Adam, bounded_sample, sigmoid

MIN_SCORE = 0.3
HELD_OUT_FOLDS, HELD_OUT = 4, 2
# Training is bounded: about this many labelled documents of each kind.
SAMPLE_DOCUMENTS = 5000
WINDOW_WORDS, STRIDE = 32, 16
# A word's own hash and those of its first bytes each have a table of this many entries.
PREFIX_BYTES = (4, 6, 8)
BUCKETS = 1 << 17
INPUTS = 1 + len(PREFIX_BYTES)
# Documents that a word must be seen in before its share of toxic ones counts for about half.
PRIOR_DOCUMENTS = 4
HIDDEN, ATTENTION, STEPS, BATCH, RATE = 8, 8, 500, 128, 0.01


def word_buckets(words: Words) -> np.ndarray:
    """For each word its entry in each table, as one number per table."""
    ends = [words.end, *(np.minimum(words.end, words.start + n) for n in PREFIX_BYTES)]
    hashes = [mix(span_hashes(words.data, words.start, end) + np.uint64(i)) for i, end in enumerate(ends)]
    return np.stack([(h >> np.uint64(47)).astype(np.int64) + i * BUCKETS for i, h in enumerate(hashes)], axis=1)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window of every text, and the text. A text without words has none."""
    n = np.where(words.counts > 0, 1 + np.maximum(0, -(-(words.counts - WINDOW_WORDS) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), n)
    return words.bounds[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE, text


class WindowNetwork:
    """Forward and backward passes over windows ``x`` (window, word, input) with a ``mask`` of real words."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = weights or {
            **{f"{way}_in": rng.normal(0, 0.5, (INPUTS, 3 * HIDDEN)) for way in ("on", "back")},
            **{f"{way}_state": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)) for way in ("on", "back")},
            **{f"{way}_bias": np.zeros(3 * HIDDEN) for way in ("on", "back")},
            "look": rng.normal(0, 0.3, (2 * HIDDEN, ATTENTION)),
            "weigh": rng.normal(0, 0.3, ATTENTION),
            "out": rng.normal(0, 0.3, 2 * HIDDEN),
            "bias": np.zeros(()),
        }

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray, saved: list | None) -> np.ndarray:
        """The state after each word, in one direction."""
        w, h, n = self.weights[f"{way}_state"], np.zeros((len(x), HIDDEN), x.dtype), HIDDEN
        given = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        states = np.empty((*x.shape[:2], n), x.dtype)
        for t in range(x.shape[1]) if way == "on" else reversed(range(x.shape[1])):
            own = h @ w
            gates = sigmoid(given[:, t, : 2 * n] + own[:, : 2 * n])
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, t, 2 * n :] + reset * own[:, 2 * n :])
            if saved is not None:
                saved.append((t, h, own[:, 2 * n :], keep, reset, new))
            h = np.where(mask[:, t, None], new + keep * (h - new), h)
            states[:, t] = h
        return states

    def _unread(self, way: str, x: np.ndarray, mask: np.ndarray, saved: list, slope: np.ndarray, gradients: dict) -> None:
        """Add the gradients of one direction, given the slope by each of its states."""
        w, back, n = self.weights[f"{way}_state"], np.zeros((len(x), HIDDEN), x.dtype), HIDDEN
        by_given, by_w = np.zeros((*x.shape[:2], 3 * n), x.dtype), np.zeros_like(w)
        for t, h, own, keep, reset, new in reversed(saved):
            total = back + slope[:, t]
            live = total * mask[:, t, None]
            by_new = live * (1 - keep) * (1 - new**2)
            by_gates = np.concatenate([live * (h - new) * keep * (1 - keep), by_new * own * reset * (1 - reset)], axis=1)
            by_given[:, t] = np.concatenate([by_gates, by_new], axis=1)
            by_own = np.concatenate([by_gates, by_new * reset], axis=1)
            by_w += h.T @ by_own
            back = total - live + live * keep + by_own @ w.T
        gradients[f"{way}_state"] = by_w
        gradients[f"{way}_in"] = np.einsum("bti,btg->ig", x, by_given)
        gradients[f"{way}_bias"] = by_given.sum((0, 1))

    def logits(self, x: np.ndarray, mask: np.ndarray, saved: dict | None = None) -> np.ndarray:
        ways = {way: None if saved is None else [] for way in ("on", "back")}
        states = np.concatenate([self._read(way, x, mask, keep) for way, keep in ways.items()], axis=2)
        look = np.tanh(states @ self.weights["look"])
        weigh = np.exp(look @ self.weights["weigh"]) * mask
        weigh /= weigh.sum(1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weigh, states)
        if saved is not None:
            saved |= ways | {"states": states, "look": look, "weigh": weigh, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        saved: dict = {}
        slope = (sigmoid(self.logits(x, mask, saved)) - target) / len(x)
        states, look, weigh = saved["states"], saved["look"], saved["weigh"]
        by_pooled = slope[:, None] * self.weights["out"]
        by_weigh = np.einsum("bh,bth->bt", by_pooled, states)
        by_score = weigh * (by_weigh - (weigh * by_weigh).sum(1, keepdims=True))
        by_look = by_score[:, :, None] * self.weights["weigh"] * (1 - look**2)
        by_states = weigh[:, :, None] * by_pooled[:, None] + by_look @ self.weights["look"].T
        found = {
            "out": saved["pooled"].T @ slope,
            "bias": slope.sum(),
            "weigh": np.einsum("bt,bta->a", by_score, look),
            "look": np.einsum("bth,bta->ha", states, by_look),
        }
        for way, part in (("on", by_states[:, :, :HIDDEN]), ("back", by_states[:, :, HIDDEN:])):
            self._unread(way, x, mask, saved[way], part, found)
        return found


def _bucket_counts(batches) -> Iterator[pa.RecordBatch]:
    """For each table entry the documents that have it, and the toxic ones."""
    for batch in batches:
        counts = np.zeros((2, INPUTS * BUCKETS), np.int64)
        for block in blocks(batch, batch["text"]):
            words = Words(block["text"], ALPHANUMERIC)
            buckets = word_buckets(words)
            for toxic, start, end in zip(block["toxic"].to_pylist(), words.bounds[:-1], words.bounds[1:]):
                own = np.unique(buckets[start:end])
                counts[0, own] += 1
                counts[1, own] += toxic
        bucket = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *map(pa.array, counts[:, bucket])], ["bucket", "n", "toxic"])


def word_inputs(n: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """How much more than usual n documents are toxic, on a logarithmic scale; 0 if there are none."""
    return np.log((toxic / share + PRIOR_DOCUMENTS) / (n + PRIOR_DOCUMENTS)).astype(np.float32)


def _new_text_inputs(block: pa.RecordBatch, tables: np.ndarray, share: float) -> tuple[Words, np.ndarray]:
    """A labelled text's words and inputs, without what the text itself added to the tables, as if it were new."""
    words = Words(block["text"], ALPHANUMERIC)
    buckets, toxic = word_buckets(words), block["toxic"].to_numpy()[words.text][:, None]
    return words, word_inputs(tables[0][buckets] - 1, tables[1][buckets] - toxic, share)


def _training_windows(tables: np.ndarray, share: float):
    """A function from batches to windows to learn from: each text's most suspicious one, and the first of clean texts."""

    def rows(batches):
        for batch in batches:
            for block in blocks(batch, batch["text"]):
                words, x = _new_text_inputs(block, tables, share)
                first, text = windows(words)
                x, mask = gather(x, words, first, text)
                worst = np.lexsort((-np.maximum(x, 0).sum((1, 2)), text))
                worst = worst[np.unique(text, return_index=True)[1]]
                target = block["toxic"].to_numpy()[text]
                start = np.unique(text, return_index=True)[1]
                chosen = np.concatenate([worst, start[target[start] == 0]])
                flat = pa.FixedSizeListArray.from_arrays(x[chosen].ravel(), WINDOW_WORDS * INPUTS)
                columns = [flat.cast(pa.list_(pa.float32())), pa.array(target[chosen]), pa.array(mask[chosen].sum(1))]
                yield pa.RecordBatch.from_arrays(columns, ["x", "toxic", "n_words"])

    return rows


def evidence(network: WindowNetwork, x: np.ndarray, words: Words) -> np.ndarray:
    """Three numbers per text: its worst window, how many windows are bad, and its length. A text without words has NaN."""
    first, text = windows(words)
    logits = network.logits(*gather(x, words, first, text)).astype(float)
    worst = np.full(len(words.counts), np.nan)
    np.fmax.at(worst, text, logits)
    bad = np.bincount(text, sigmoid(logits), len(worst))
    return np.column_stack([worst, 3 * np.log(bad + 0.1), np.log1p(words.counts)])


def _training_evidence(tables: np.ndarray, share: float, weights: dict[str, np.ndarray]):
    """A function from batches to the evidence of labelled texts."""

    def rows(batches):
        for batch in batches:
            for block in blocks(batch, batch["text"]):
                words, x = _new_text_inputs(block, tables, share)
                if len(words):
                    found = evidence(WindowNetwork(weights), x, words)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found.T), block["toxic"]], ["worst", "bad", "size", "toxic"])

    return rows


def gather(x: np.ndarray, words: Words, first: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of each window's words, zero after the text's end, and the mask of real words."""
    at = first[:, None] + np.arange(WINDOW_WORDS)
    mask = at < words.bounds[text + 1][:, None]
    return np.where(mask[:, :, None], x[np.minimum(at, len(x) - 1)], 0), mask


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> dict | None:
    """A model from a bounded sample of documents with labels (``doc_id``, ``toxic`` 1 or 0); None without both kinds."""
    marks = labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("marked"), F.col("toxic").cast("long"))
    kinds = [bounded_sample(marks.where(F.col("toxic") == kind), "marked", SAMPLE_DOCUMENTS) for kind in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(kinds[0].unionByName(kinds[1])), F.col("doc_id") == F.col("marked"))
    rows = rows.select("text", "toxic")
    n, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return None
    counts = rows.mapInArrow(_bucket_counts, "bucket bigint, n bigint, toxic bigint").groupBy("bucket")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    tables = np.zeros((2, INPUTS * BUCKETS), np.int32)
    tables[:, counts["bucket"].to_numpy()] = counts["n"].to_numpy(), counts["toxic"].to_numpy()
    sample = rows.mapInArrow(_training_windows(tables, toxic / n), "x array<float>, toxic bigint, n_words bigint").toArrow()
    x = sample["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, WINDOW_WORDS, INPUTS)
    mask = np.arange(WINDOW_WORDS) < sample["n_words"].to_numpy()[:, None]
    target = sample["toxic"].to_numpy()
    network, rng = WindowNetwork(), np.random.default_rng(1)
    adam = Adam(network.weights, RATE)
    for _ in range(STEPS):
        some = rng.integers(0, len(x), BATCH)
        adam.step(network.gradients(x[some].astype(float), mask[some], target[some]))
    weights = {name: w.astype(np.float32) for name, w in network.weights.items()}
    found = rows.mapInArrow(
        _training_evidence(tables, toxic / n, weights), "worst double, bad double, size double, toxic bigint"
    ).toPandas()
    found = found[found["worst"].notna()]
    final = _fit_logistic(found[["worst", "bad", "size"]].to_numpy(), found["toxic"].to_numpy())
    # Toxic documents are more frequent in the sample than among all labels.
    usual = marks.agg(F.avg("toxic")).first()[0]
    final["bias"] += np.log(usual / (1 - usual)) - np.log(toxic / (n - toxic))
    return {"weights": weights, "inputs": word_inputs(*tables, toxic / n), "final": final}


def _fit_logistic(x: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Weights and bias of a logistic regression."""
    weights = {"x": np.zeros(x.shape[1]), "bias": np.zeros(())}
    adam = Adam(weights, 0.02)
    for _ in range(2000):
        slope = (sigmoid(x @ weights["x"] + weights["bias"]) - target) / len(x)
        adam.step({"x": x.T @ slope, "bias": slope.sum()})
    return weights


def toxicity_score(documents: DataFrame, model: dict | None):
    """The probability that a text is toxic; 0 for a text without words, null included, and without a model."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for block in blocks(texts, texts):
            words = Words(block, ALPHANUMERIC)
            score = np.zeros(len(block))
            if shared.value and len(words):
                x = shared.value["inputs"][word_buckets(words)]
                found, final = evidence(WindowNetwork(shared.value["weights"]), x, words), shared.value["final"]
                score = np.nan_to_num(sigmoid(found @ final["x"] + final["bias"]), nan=0.0)
            scores.append(score)
        return pa.array(np.concatenate(scores))

    return F.arrow_udf(score, "double")(documents["text"])


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from three quarters of the labels; the rest is marked ``held_out``."""
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT
    model = learn_toxicity(documents, labels.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity_score(documents, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= MIN_SCORE).cast("int")
    )
