import string

import numpy as np
import pytest

from landfall.llm import quality
from landfall.llm.arrays import Ragged
from landfall.llm.quality import PASSAGE_WORDS, QualityModel
from landfall.llm.queries import read_corpus_table
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df
from tests.llm.gradients import assert_gradients, perturb_weights
from tests.support import create_df, collect_rows


@pytest.fixture(scope="module")
def labels(spark, learning_dir):
    return read_corpus_table(spark, learning_dir, "labels").withColumnRenamed(
        "quality", "label"
    )


def collect_quality_assessments(model, docs):
    return [
        assessment for (assessment,) in collect_rows(docs.select(model.assess("text")))
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(9)
    bags = Ragged.of_lengths(rng.standard_normal((9, 5)), [1, 5, 3])
    targets = np.array([1, 0, 1])
    weights = perturb_weights(quality.init_weights(rng, 5))

    def compute_loss(weights):
        scores = quality.forward_pass(weights, bags).scores
        return -np.log(np.where(targets, scores, 1 - scores)).mean()

    assert_gradients(
        compute_loss, weights, quality.compute_gradients(weights, bags, targets)
    )


def test_attention_identifies_corrupted_passage(spark):
    rng, texts = np.random.default_rng(10), []
    for doc_id in range(240):
        passages = rng.choice([*string.ascii_lowercase], (8, PASSAGE_WORDS, 4))
        if doc_id % 2:
            # Deliberately corrupt one of the eight passages.
            passages[doc_id % 7, :, -1] = "!"
        texts.append(
            " ".join("".join(word) for passage in passages for word in passage)
        )
    docs = create_documents_df(spark, enumerate(texts))
    labels_df = create_df(
        spark, "doc_id long, label int", [(n, 1 - n % 2) for n in range(200)]
    )
    held_out = collect_quality_assessments(QualityModel.fit(docs, labels_df), docs)[
        200:
    ]
    for doc_id, assessment in enumerate(held_out, 200):
        assert assessment["score"] == pytest.approx(1 - doc_id % 2, abs=0.1)
        assert not doc_id % 2 or assessment["attention"][doc_id % 7] > 0.5


def test_bounded_sample_is_independent_of_partitioning(corpus, labels):
    sample_limits = {"sample_documents": 50, "sample_passages": 200}
    model_a, model_b = (
        QualityModel.fit(corpus.repartition(n), labels, **sample_limits) for n in (1, 5)
    )
    assert np.array_equal(model_a.weights["encoder"], model_b.weights["encoder"])


def test_edge_case_documents_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (6, 0),
        (6, 1),
        (7, None),
        (None, 1),
        (8, 1),
        (99, 0),
    ]
    model = QualityModel.fit(
        odd_docs, create_df(spark, "doc_id long, label int", label_rows)
    )
    assessments = collect_quality_assessments(model, odd_docs)
    assert (
        len(assessments) == len(EDGE_CASE_ROWS)
        and assessments[0] == assessments[1]
        and assessments[0]["score"] < 0.1
    )
    for assessment in assessments:
        assert 0 <= assessment["score"] <= 1
        assert sum(assessment["attention"]) == pytest.approx(1, abs=1e-4)


def test_empty_table(no_docs, odd_docs, labels):
    untrained_model = QualityModel.fit(no_docs, labels)
    assert {
        assessment["score"]
        for assessment in collect_quality_assessments(untrained_model, odd_docs)
    } == {0.5}
    assert not collect_quality_assessments(untrained_model, no_docs)
