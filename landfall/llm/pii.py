"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. The tagger also scans the full text in overlapping windows
and adds what they miss: national phone numbers, `name [at] host`, `10[.]0[.]0[.]1`. Each window is
decoded independently. A span near a window boundary may be truncated, so it is decoded again in a
surrounding window that expands until it contains the whole span. From all candidate spans in a
text, the non-overlapping subset with the highest total score is selected.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from landfall.llm import tagger
from landfall.llm.adam import Weights, minimise
from landfall.llm.arrays import MAX_BATCH_BYTES, Ragged, ragged_arange
from landfall.llm.corpus import make_text_udf
from landfall.llm.pii_examples import Window, build_training_examples, sample_windows
from landfall.llm.pii_patterns import PII_KINDS, Span, find_base_spans, is_plausible

SAMPLE_WINDOWS = 8192

WINDOW, OVERLAP = 640, 72

# Spans this close to a window boundary are decoded again: they may be truncated at the last whole word.
_MARGIN = OVERLAP // 2
_WIDTH_STEP, _WINDOWS_PER_CALL = 128, 384

_EXAMPLES = 16_000
_STEPS = 800
_EXAMPLES_PER_STEP = 32
_RATE = 0.03

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiDetector:
    weights: Weights

    @classmethod
    def fit(cls, labelled_df: DataFrame, sample: int = SAMPLE_WINDOWS) -> "PiiDetector":
        """Train on up to `sample` windows from (text, spans) rows; each span is (kind, start, end).

        Null texts and span lists are treated as empty. Empty input trains on synthetic values only.
        """
        return cls(
            _train(
                sample_windows(
                    labelled_df.select("text", "spans"), _get_labelled_spans, sample
                )
            )
        )

    @classmethod
    def fit_to_patterns(
        cls, docs_df: DataFrame, sample: int = SAMPLE_WINDOWS
    ) -> "PiiDetector":
        """Train like `fit` on an unlabelled corpus, using regex matches as labels."""
        return cls(
            _train(sample_windows(docs_df.select("text"), _get_pattern_spans, sample))
        )

    def spans(self, text: Column | str) -> Column:
        """Return a column of each text's (kind, start, end, base) spans, ordered by kind and start.

        Regex spans are always kept. Tagger spans are added if they overlap no regex span and pass
        validation for their kind. A null or empty text has no spans.
        """
        return make_text_udf(self._span_lists, _SPANS_SCHEMA, 2 * MAX_BATCH_BYTES)(text)

    def redact(self, docs_df: DataFrame) -> DataFrame:
        """Replace PII in `text` with placeholders such as [EMAIL], keeping all rows and columns.

        Overlapping spans share one placeholder, and a null text stays null.
        """
        redact_udf = make_text_udf(self._masked, "string", 2 * MAX_BATCH_BYTES)
        return docs_df.withColumn("text", redact_udf("text"))

    def find(self, texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
        """Yield (text, spans) for each text in a batch."""
        proposals = self._proposals(texts)
        for text_idx, text in enumerate(texts.to_pylist()):
            spans = find_base_spans(text or "")
            if text_idx in proposals:
                spans += resolve_overlapping_spans(
                    _filter_proposals(text, spans, proposals[text_idx])
                )
            yield text, sorted(
                spans, key=lambda span: (PII_KINDS.index(span.kind), span.start)
            )

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in self.find(texts)], _ARROW_SPANS_TYPE)

    def _masked(self, texts: pa.Array) -> pa.Array:
        masked_texts = [
            _mask_spans(text, spans) if spans else text
            for text, spans in self.find(texts)
        ]
        return pa.array(masked_texts, pa.string())

    def _proposals(self, column: pa.Array) -> dict[int, list[tuple[Span, float]]]:
        """Return the scored candidate spans from all windows, keyed by text index."""
        content = Ragged.of_bytes(column).values
        char_counts = pc.utf8_length(column).fill_null(0)
        texts = Ragged.of_lengths(
            content[(content & 0xC0) != 0x80], char_counts.to_numpy()
        )
        symbols = np.minimum(
            np.append(texts.values, np.zeros(WINDOW, np.uint8)), tagger.OTHER
        )
        stride = WINDOW - OVERLAP
        window_indices = ragged_arange(
            0, np.maximum(-(-(texts.lengths - OVERLAP) // stride), texts.lengths > 0)
        )
        text_indices = window_indices.owners()
        starts = window_indices.values * stride
        ends = np.minimum(starts + WINDOW, texts.lengths[text_indices])
        lengths = texts.lengths
        target_ranges = np.column_stack([starts, ends])

        proposals = defaultdict(list)
        while True:
            partial_spans = []
            detections = self._decode(
                symbols, texts.offsets[text_indices] + starts, ends - starts
            )
            for window_idx, kind, start, end, score in detections:
                text_idx = int(text_indices[window_idx])
                offset = int(starts[window_idx])
                span = Span(PII_KINDS[kind], offset + start, offset + end, base=False)
                target_start, target_end = target_ranges[window_idx]
                if span.end <= target_start or target_end <= span.start:
                    continue
                near_left_boundary = offset > 0 and start < _MARGIN
                near_right_boundary = ends[window_idx] < min(
                    lengths[text_idx], span.end + _MARGIN
                )
                if not (near_left_boundary or near_right_boundary):
                    proposals[text_idx].append((span, score))
                elif (target_start, target_end) == (offset, ends[window_idx]):
                    partial_spans.append((text_idx, span.start, span.end))
                else:
                    # From here the target range only grows and is bounded by the text, so the loop terminates.
                    partial_spans.append(
                        (
                            text_idx,
                            min(target_start, span.start),
                            max(target_end, span.end),
                        )
                    )
            if not partial_spans:
                return proposals
            text_indices, target_ranges = _merge_overlapping_pieces(partial_spans)
            context_sizes = np.maximum(
                target_ranges[:, 1] - target_ranges[:, 0], WINDOW // 2
            )
            starts = np.maximum(target_ranges[:, 0] - context_sizes, 0)
            ends = np.minimum(
                target_ranges[:, 1] + context_sizes, lengths[text_indices]
            )

    def _decode(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tagger.Detection]:
        """Decode windows, padding each based only on its own length so batching cannot affect results."""
        widths = -(-lengths // _WIDTH_STEP) * _WIDTH_STEP
        for width in np.unique(widths):
            window_indices = np.flatnonzero(widths == width)
            batch_size = max(1, _WINDOWS_PER_CALL * WINDOW // max(width, WINDOW))
            for batch_indices in np.array_split(
                window_indices, -(-len(window_indices) // batch_size)
            ):
                batch = np.lib.stride_tricks.sliding_window_view(symbols, width)[
                    starts[batch_indices]
                ]
                batch[np.arange(width) >= lengths[batch_indices, None]] = tagger.EDGE
                padded = np.pad(
                    batch, [(0, 0), (1, 1)], constant_values=tagger.EDGE
                ).T.copy()
                for window_idx, kind, start, end, score in tagger.decode(
                    self.weights, padded
                ):
                    yield tagger.Detection(
                        batch_indices[window_idx], kind, start - 1, end - 1, score
                    )


def resolve_overlapping_spans(proposals: list[tuple[Span, float]]) -> list[Span]:
    """Select the non-overlapping spans with the highest total score (weighted interval scheduling)."""
    proposals = sorted(proposals, key=lambda proposal: (proposal[0].end, proposal))
    ends = [span.end for span, _ in proposals]
    best_scores = [0.0]
    for span, score in proposals:
        best_scores.append(
            max(best_scores[-1], score + best_scores[bisect_right(ends, span.start)])
        )
    selected, remaining = [], len(proposals)
    while remaining:
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(proposals[remaining - 1][0])
            remaining = bisect_right(ends, selected[-1].start)
        else:
            remaining -= 1
    return selected[::-1]


def _merge_overlapping_pieces(
    partial_spans: list[tuple[int, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent (text index, start, end) spans; return text indices and bounds."""
    text_indices, bounds = [], []
    for text_idx, start, end in sorted(partial_spans):
        if text_indices and text_indices[-1] == text_idx and start <= bounds[-1][1]:
            bounds[-1][1] = max(bounds[-1][1], end)
        else:
            text_indices.append(text_idx)
            bounds.append([start, end])
    return np.array(text_indices), np.array(bounds)


def _train(windows: list[Window]) -> Weights:
    symbols, tags = build_training_examples(windows, _EXAMPLES)
    rng = np.random.default_rng(0)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = rng.integers(_EXAMPLES, size=_EXAMPLES_PER_STEP)
        return tagger.compute_loss_and_gradients(
            weights, symbols[:, batch_indices], tags[:, batch_indices]
        )[1]

    return minimise(
        tagger.init_weights(rng, len(PII_KINDS)), compute_batch_gradients, _STEPS, _RATE
    )


def _get_labelled_spans(row: dict) -> list[Span]:
    return [
        Span(span["kind"], span["start"], span["end"]) for span in row["spans"] or ()
    ]


def _get_pattern_spans(row: dict) -> list[Span]:
    return find_base_spans(row["text"] or "")


def _filter_proposals(
    text: str, base_spans: list[Span], proposals: list[tuple[Span, float]]
) -> list[tuple[Span, float]]:
    is_covered = np.zeros(len(text), bool)
    for span in base_spans:
        is_covered[span.start : span.end] = True
    return [
        (span, score)
        for span, score in proposals
        if not is_covered[span.start : span.end].any()
        and is_plausible(span.kind, text[span.start : span.end])
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, last_end = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += text[last_end : span.start], f"[{span.kind.upper()}]"
        last_end = max(last_end, span.end)
    return "".join(parts) + text[last_end:]
