"""Tests for the FTRL learner and toxicity classifier. All toxic examples are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm.ftrl import FtrlLearner, FtrlSettings
from pricewright.llm.queries import (
    read_corpus_table,
    train_corpus_toxicity_model,
    toxicity_scores,
)
from pricewright.llm.toxicity import HashedFeatures
from pricewright.support.frames import create_small_dataframe


def make_labels_df(spark, labels):
    return create_small_dataframe(spark, enumerate(labels), "doc_id long, toxic int")


def learned(model):
    return model.slots.tolist(), model.weights.tolist(), model.intercept


def test_ftrl_learner_matches_published_update_rule():
    settings = FtrlSettings(alpha=0.5, beta=1.0, l1=0.7, l2=0.2, non_negative=False)
    learner = FtrlLearner(6, settings)
    z = [0.0] * 7
    n = [0.0] * 7
    rng = np.random.default_rng(3)

    def compute_weight(slot):
        l1, l2 = (0, 0) if slot == 6 else (settings.l1, settings.l2)
        learning_rate = settings.alpha / (settings.beta + math.sqrt(n[slot]))
        return (
            0.0
            if abs(z[slot]) <= l1
            else -(z[slot] - math.copysign(l1, z[slot])) / (1 / learning_rate + l2)
        )

    for _ in range(200):
        slots = rng.choice(5, 2, replace=False)
        learner.learn(slots, np.ones(2), label := 0 in slots)
        weights = {slot: compute_weight(slot) for slot in (*slots, 6)}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for slot, weight in weights.items():
            z[slot] += (
                gradient
                - weight
                * (math.sqrt(n[slot] + gradient**2) - math.sqrt(n[slot]))
                / settings.alpha
            )
            n[slot] += gradient**2
    expected = {slot: compute_weight(slot) for slot in range(7) if compute_weight(slot)}
    assert dict(zip(*learner.solution(), strict=True)) == pytest.approx(
        expected, rel=1e-3
    )


def test_features_do_not_cross_document_boundaries():
    doc_indices, _ = HashedFeatures().present(pa.array(["a b c d", "", "a a", "b"]))
    assert np.bincount(doc_indices).tolist() == [4 + 3 + 2 + 1, 0, 2, 1]
