"""Build training examples for the PII tagger: labelled windows augmented with synthetic values.

Labels alone would teach the tagger only the formats they already cover. Synthetic values add other
formats, along with hard negatives such as numbers that look like PII but are not.
"""

import random
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size, when

from landfall.llm.arrays import iter_bounded_batches
from landfall.llm.corpus import prefilter_sample, hash_to_uniform
from landfall.llm.pii_patterns import PII_KINDS, Span
from landfall.llm.tagger import EDGE, OTHER, spans_to_tags

EXAMPLE_CHARACTERS = 78

# Template placeholders: # is a digit, N a number up to 255, W a word, L a mailbox, T a top-level
# domain and H a hexadecimal string. The templates under None are hard negatives (not PII).
VALUE_TEMPLATES = {
    "email": (
        *(
            "L@W.T",
            "L@W#.W.T",
            "L @ W.T",
            "L[at]W.T",
            "L(at)W.W.T",
            "L [at] W.T",
            "L (at) W.T",
        ),
        *(
            "L [at] W [dot] T",
            "L(at)W(dot)T",
            "L at W dot T",
            "L [at] W# [dot] W [dot] T",
        ),
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N", "N.N.N[.]N"),
    "card": (
        *(
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "#### ###### #####",
        ),
        *("####.####.####.####", "####/####/####/####"),
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "+###########", "(###) ###-####"),
        *(
            "###-###-####",
            "###.###.####",
            "### ### ####",
            "1-###-###-####",
            "0## #### ####",
        ),
        *("0# ## ## ## ##", "00## ### #######", "(0##) #######"),
    ),
    None: (
        *(
            "20##-##-##",
            "20##-##-## ##:##:##",
            "##/##/20##",
            "##.##.19##",
            "19##-20##",
            "#.#.#",
        ),
        *(
            "#,###,###,###.##",
            "###,###,###",
            "#.#########",
            "978-#-###-#####-#",
            "##########",
        ),
        *(
            "#########",
            "############",
            "N N N N",
            "19## 19## 20##",
            "W-#########",
            "H",
            "W=H",
        ),
        *("W at W", "@W", "W.T", "www.W.T/W", "W (W) [N]", "N", "W @ N"),
    ),
}

_MAILBOX_TEMPLATES = ("W", "W.W", "W_W", "W##", "W.##")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")

# A slice of text and its spans as (kind index, start, end).
Window = tuple[str, list[tuple[int, int, int]]]
Labeller = Callable[[dict], list[Span]]


def sample_windows(df: DataFrame, label: Labeller, limit: int) -> list[Window]:
    """Sample up to `limit` distinct windows from the `text` column, with spans supplied by `label`.

    Candidates are centred on each span and on the middle of each text, then sampled by hash.
    """
    windows_df = df.mapInArrow(
        partial(_extract_window_batches, label), "text string, spans array<array<long>>"
    )
    # Windows that contain a span are rare, so oversample them by a factor of four.
    sample_key = hash_to_uniform("text", "spans") / when(
        size("spans") > 0, 4
    ).otherwise(1)
    candidates_df = prefilter_sample(windows_df, sample_key, limit, df.count())
    sampled_rows = candidates_df.distinct().orderBy(sample_key).limit(limit).collect()
    return [(text, [tuple(span) for span in spans]) for text, spans in sampled_rows]


def build_training_examples(
    windows: Sequence[Window], num_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbols and tags shaped (time, examples). Most windows without spans get a synthetic value."""
    rng = random.Random(0)
    symbols = np.full((EXAMPLE_CHARACTERS + 2, num_examples), EDGE, np.uint8)
    tags = np.zeros_like(symbols)
    for example_idx in range(num_examples):
        text, spans = windows[example_idx % len(windows)] if windows else ("", [])
        if not spans and rng.random() < 0.9:
            text, spans = _insert_synthetic_value(text, rng)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols[1 : len(text) + 1, example_idx] = np.minimum(code_points, OTHER)
        shifted_spans = [(kind, start + 1, end + 1) for kind, start, end in spans]
        tags[:, example_idx] = spans_to_tags(len(tags), shifted_spans, len(PII_KINDS))
    return symbols, tags


def generate_synthetic_value(template: str, rng: random.Random) -> str:
    """Generate a random value from a template. See VALUE_TEMPLATES for the placeholders."""

    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "#":
                return rng.choice(string.digits)
            case "N":
                return str(rng.randrange(rng.choice([10, 256, 256])))
            case "W":
                return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
            case "L":
                return generate_synthetic_value(rng.choice(_MAILBOX_TEMPLATES), rng)
            case "T":
                return rng.choice(_TOP_LEVEL_DOMAINS)
        return rng.randbytes(rng.randint(4, 20)).hex()

    return re.sub("[#NWLTH]", fill_placeholder, template)


def _insert_synthetic_value(text: str, rng: random.Random) -> Window:
    kind = rng.choices(
        list(VALUE_TEMPLATES),
        [len(templates) ** 0.5 for templates in VALUE_TEMPLATES.values()],
    )[0]
    value = generate_synthetic_value(rng.choice(VALUE_TEMPLATES[kind]), rng)
    prefix, suffix = rng.choice(
        [*[(" ", " ")] * 4, (": ", ", "), ("\n", ".\n"), (" (", ") ")]
    )
    suffix = rng.choice([suffix, suffix, ". "])
    insert_pos = rng.randint(0, min(len(text), EXAMPLE_CHARACTERS - len(value) - 4))
    before = "" if rng.random() < 0.05 else text[:insert_pos].rstrip() + prefix
    after = "" if rng.random() < 0.05 else suffix + text[insert_pos:].lstrip()
    spans = (
        [(PII_KINDS.index(kind), len(before), len(before) + len(value))] if kind else []
    )
    return (before + value + after)[:EXAMPLE_CHARACTERS], spans


def _extract_window_batches(
    label: Labeller, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(pa.list_(pa.int64()))})
    for batch in iter_bounded_batches(batches):
        windows = [
            {"text": text, "spans": spans}
            for row in batch.to_pylist()
            for text, spans in _extract_windows(row["text"] or "", label(row))
        ]
        yield pa.RecordBatch.from_pylist(windows, schema)


def _extract_windows(text: str, labels: list[Span]) -> Iterator[Window]:
    """Yield a text's candidate windows, skipping any that would truncate a span."""
    spans = sorted(
        (label.start, label.end, PII_KINDS.index(label.kind)) for label in labels
    )
    running_max_ends = list(accumulate((end for _, end, _ in spans), max))
    for centre in [len(text) // 2, *((start + end) // 2 for start, end, _ in spans)]:
        window_start = max(0, centre - EXAMPLE_CHARACTERS // 2)
        window_end = window_start + EXAMPLE_CHARACTERS
        overlapping = spans[
            bisect_right(running_max_ends, window_start) : bisect_left(
                spans, (window_end,)
            )
        ]
        if all(
            window_start <= start and end <= window_end for start, end, _ in overlapping
        ):
            yield text[window_start:window_end], [
                (kind, start - window_start, end - window_start)
                for start, end, kind in overlapping
            ]
