"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import tagger
from landfall.llm.pii import OVERLAP, WINDOW, PiiDetector, resolve_overlapping_spans
from landfall.llm.pii_patterns import Span, find_base_spans, is_plausible
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df
from tests.llm.gradients import assert_gradients, perturb_weights
from tests.support import assert_same_rows, collect_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def detector(corpus):
    return PiiDetector.fit_to_patterns(corpus)


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(11)
    fragments = [
        *"ab..@@_-+ ()é",
        "1",
        "25",
        "300",
        "1.2.",
        "@c.de",
        "4111 1111 1111 1111",
        "+49 301",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_base_spans(text) == [
            Span(kind, *match.span())
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if is_plausible(kind, match[0])
        ]


def test_plausibility_checks_reject_invalid_values():
    assert not find_base_spans(
        "1.2.3.256, 4111111111111112, +1 234 5678, 1.1.1." + "9" * 5000
    )
    kinds = [
        span.kind
        for span in find_base_spans("+1 234 56789, 4111111111111111, 1.2.3.0255")
    ]
    assert kinds == ["ip", "card", "phone"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    weights = perturb_weights(tagger.init_weights(rng, 2))
    symbols = rng.integers(130, size=(12, 2))
    tags = np.transpose(
        [tagger.spans_to_tags(12, s, 2) for s in ([(0, 1, 4), (1, 6, 11)], [(1, 2, 4)])]
    )

    def compute_loss(weights):
        return tagger.compute_loss_and_gradients(weights, symbols, tags)[0]

    assert_gradients(
        compute_loss,
        weights,
        tagger.compute_loss_and_gradients(weights, symbols, tags)[1],
    )


def test_viterbi_returns_most_likely_path():
    rng = np.random.default_rng(13)
    weights = perturb_weights(tagger.init_weights(rng, 2))
    weights["transitions"] += 0.8
    all_spans = [
        (k, a, b)
        for k, a, b in product(range(2), range(1, 7), range(1, 7))
        if b - a > 1
    ]
    span_pairs = [
        [first, second]
        for first in all_spans
        for second in all_spans
        if first[2] < second[1]
    ]
    taggings = [[], *([span] for span in all_spans), *span_pairs]
    for symbols in rng.integers(130, size=(12, 7, 1)):
        losses = [
            tagger.compute_loss_and_gradients(
                weights, symbols, tagger.spans_to_tags(7, spans, 2)[:, None]
            )[0]
            for spans in taggings
        ]
        assert np.exp(-np.array(losses)).sum() == pytest.approx(1)
        decoded = [detection[1:4] for detection in tagger.decode(weights, symbols)]
        assert decoded[::-1] == taggings[np.argmin(losses)]


@pytest.mark.parametrize("shape", [(2, 1), (9, 3), (130, 40)])
def test_decoding_tag_scores_match_training_emissions(shape):
    rng = np.random.default_rng(14)
    weights = perturb_weights(tagger.init_weights(rng, 4))
    symbols = rng.integers(130, size=shape)
    training_emissions = tagger._compute_emissions(
        weights, tagger._rnn_forward(weights, symbols)
    )
    assert tagger._compute_tag_scores(weights, symbols) == pytest.approx(
        training_emissions, abs=1e-9
    )


def test_decoding_peak_memory_is_close_to_tag_score_array_size():
    rng, num_kinds = np.random.default_rng(15), 4
    weights = tagger.init_weights(rng, num_kinds)
    weights["transitions"] -= 100
    symbols = rng.integers(130, size=(WINDOW, 100), dtype=np.uint8)
    tracemalloc.start()
    try:
        assert not list(tagger.decode(weights, symbols))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * symbols.size * 2 * num_kinds * weights["output"].itemsize


def test_edge_case_spans_are_independent_of_batching(detector):
    texts = [*(text for _, text in EDGE_CASE_ROWS), *["call (202) 555-0147 today"] * 2]
    batch_results = list(detector.find(pa.array(texts)))
    assert batch_results == [
        next(detector.find(pa.array([text], pa.string()))) for text in texts
    ]
    assert [len(spans) for _, spans in batch_results] == [0] * len(EDGE_CASE_ROWS) + [
        1,
        1,
    ]


def test_overlapping_spans_are_resolved_by_total_score():
    a, b, c, d = (
        Span("phone", *bounds, False) for bounds in [(0, 5), (3, 12), (5, 14), (20, 30)]
    )
    assert resolve_overlapping_spans([(d, 1), (b, 5), (a, 3), (c, 3), (d, 2)]) == [
        a,
        c,
        d,
    ]
    assert resolve_overlapping_spans([(b, 7), (a, 3), (c, 3)]) == [b]


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("phone", "(202) 555-0147"),
        ("email", "jane.doe [at] example [dot] org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("card", "4111.1111.1111.1111"),
    ],
)
def test_tagger_detects_alternate_formats_across_window_boundaries(
    detector, kind, value
):
    starts = range(WINDOW - OVERLAP - 40, WINDOW + 5)
    texts = [("été the " * 99)[: start - 2] + f"s {value} and more" for start in starts]
    for start, (_, spans) in zip(starts, detector.find(pa.array(texts))):
        assert spans == [Span(kind, start, start + len(value), base=False)]


def test_email_longer_than_overlap_is_not_split_at_window_boundaries(detector):
    value = (
        "jane.doe [at] accounts [dot] northern [dot] branches [dot] example [dot] org"
    )
    starts = range(WINDOW - OVERLAP - len(value), WINDOW + 5)
    texts = [("été the " * 99)[: start - 2] + f"s {value} and more" for start in starts]
    actual = [spans for _, spans in detector.find(pa.array(texts))]
    expected = [
        [Span("email", start, start + len(value), base=False)] for start in starts
    ]
    match_count = sum(
        spans == expected_spans for spans, expected_spans in zip(actual, expected)
    )
    assert len(value) > OVERLAP and match_count == len(texts)


def test_spans_covering_multiple_windows_are_not_split(monkeypatch):
    def fake_decode(_, symbols):
        for window, row in enumerate(symbols.T):
            for match in re.finditer(rb"[a-z]*@[a-z]*", row.tobytes()):
                yield tagger.Detection(window, 0, *match.span(), 1.0)

    monkeypatch.setattr(tagger, "decode", fake_decode)
    value = "a" * 3 * WINDOW + "@" + "b" * 2 * WINDOW
    starts = [0, 1, WINDOW - OVERLAP, 4 * WINDOW]
    texts = [" " * start + value + " " * start for start in starts]
    for start, (_, spans) in zip(starts, PiiDetector({}).find(pa.array(texts))):
        assert spans == [Span("email", start, start + len(value), base=False)]


def test_redaction_changes_only_pii(spark, detector):
    redactions = {
        "😀 a@example.org or 202-555-0147 now": "😀 [EMAIL] or [PHONE] now",
        "+12025550147@192.0.2.1": "[EMAIL]",
        "On 2020-01-31 12:30:00, 1,234,567,890.50 at 3.1.4": None,
    }
    docs = create_documents_df(
        spark, [*EDGE_CASE_ROWS, *[(0, text) for text in redactions]]
    )
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        *EDGE_CASE_ROWS,
        *[(0, after or before) for before, after in redactions.items()],
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)


def test_empty_table(no_docs, odd_docs):
    untrained_detector = PiiDetector.fit_to_patterns(no_docs)
    assert collect_rows(odd_docs.select(untrained_detector.spans("text"))) == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert untrained_detector.redact(no_docs).isEmpty()
