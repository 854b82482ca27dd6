import os

import numpy as np
import pyarrow as pa
import pytest
from cairn.llm.language import  learn_dictionaries, languages_query
from cairn.llm.quality import quality_query
from cairn.llm.toxicity import INPUTS, WindowNetwork, toxicity_query


@pytest.mark.parametrize("query, label, least", [(quality_query, "quality", 0.95), (toxicity_query, "toxic", 0.9)])
def test_held_out_accuracy(spark, sf_small, query, label, least):
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    found = query(spark, sf_small).where("held_out").join(labels, "doc_id").toPandas()
    assert len(found) > 50 and (found["predicted"] == found[label]).mean() >= least


def test_held_out_languages(spark, sf_small):
    known = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang")
    found = languages_query(spark, sf_small).where("held_out").join(known, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() >= 0.95


def test_a_language_of_many_copies_has_a_dictionary(spark):
    copies = spark.range(100_000).selectExpr("'x' lang", "'the same text' text")
    others = spark.range(50).selectExpr("'x' lang", "concat('text number ', id) text")
    assert learn_dictionaries(copies.union(others))["x"].count(b"number") > 20


def test_dictionaries_hold_more_than_a_common_header(spark):
    texts = spark.range(30).selectExpr("'x' lang", "concat(repeat('header ', 100), repeat(concat('body', id, ' '), 1000)) text")
    dictionary = learn_dictionaries(texts)["x"]
    assert dictionary.count(b"body") > dictionary.count(b"header")


def test_network_gradients():
    rng = np.random.default_rng(3)
    mask = np.arange(7) < np.array([7, 3, 1, 5])[:, None]
    x, target = rng.normal(size=(4, 7, INPUTS)) * mask[:, :, None], np.array([1, 0, 1, 0])
    network = WindowNetwork()

    def loss():
        z = network.logits(x, mask)
        return np.mean(np.logaddexp(0, z) - target * z)

    for name, gradient in network.gradients(x, mask, target).items():
        weights = network.weights[name].reshape(-1)
        before, step = weights[0], 1e-5
        weights[0] = before + step
        up = loss()
        weights[0] = before - step
        slope = (up - loss()) / (2 * step)
        weights[0] = before
        assert np.ravel(gradient)[0] == pytest.approx(slope, abs=1e-7)
