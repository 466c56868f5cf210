"""A quality classifier that learns which passages matter from labels of whole documents.

Every passage is encoded, gated attention weighs the passages of a document, and their weighted mean
is scored (Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", 2018). A
passage is described by its characters, its word lengths and how much it repeats itself.
"""

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from landfall.llm.adam import Weights, minimise, random_matrix
from landfall.llm.arrays import Ragged, ranges, split_words
from landfall.llm.corpus import shortlist, text_function, uniform_draw
from landfall.storage.workspace import Scratch

PASSAGE_WORDS = 48

# The sample that the model is fitted on. Its passages take at most 35 MB.
SAMPLE_DOCUMENTS = 6000
SAMPLE_PASSAGES = 100_000

# The characters that are counted: each of these groups, and then all other bytes together.
_CHARACTER_GROUPS = (
    *string.ascii_lowercase,
    *string.punctuation,
    string.ascii_uppercase,
    string.digits,
)
_LONGEST_WORD = 16
_CHARACTER_KINDS = len(_CHARACTER_GROUPS) + 1
_FEATURES = _CHARACTER_KINDS + _LONGEST_WORD + 4

_ENCODING, _ATTENTION = 24, 12
_STEPS = 400
_DOCUMENTS_PER_STEP = 96
_RATE = 0.01
_DECAY = 0.1


class Attended(NamedTuple):
    """What the network computes on its way to the scores: per passage, then per document."""

    encodings: np.ndarray
    signals: np.ndarray
    gates: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_documents: int = SAMPLE_DOCUMENTS,
        sample_passages: int = SAMPLE_PASSAGES,
    ) -> "QualityModel":
        """Learn from the documents (doc_id, text) that have labels (doc_id, label) of 0 or 1.

        Whole documents are drawn by a hash until either bound of the sample is reached. Null ids
        and labels teach nothing, and several labels of one id are averaged. Without any labelled
        document, every score is one half.
        """
        sample = _sample(docs, labels, sample_documents, sample_passages)
        draw = np.random.default_rng(0)
        weights = initial_weights(draw, _FEATURES)
        if not len(sample):
            return cls(weights, np.float32(0), np.float32(1))
        flat = Ragged.of_bytes(sample["passages"].combine_chunks(), np.float32)
        features = flat.values.reshape(-1, _FEATURES)
        targets = sample["label"].to_numpy()
        mean = features.mean(axis=0)
        spread = features.std(axis=0) + 0.1
        bags = Ragged((features - mean) / spread, flat.offsets // _FEATURES)

        def on_next_batch(weights: Weights) -> Weights:
            chosen = draw.integers(len(bags), size=_DOCUMENTS_PER_STEP)
            return gradients(
                weights, bags.take(chosen), targets[chosen].astype(np.float32)
            )

        return cls(
            minimise(weights, on_next_batch, _STEPS, _RATE, _DECAY), mean, spread
        )

    def assess(self, text: Column | str) -> Column:
        """The struct (score, attention) for a whole text.

        `score` is the probability of the label 1, and `attention` has the weight of each passage.
        A null or empty text is one passage without any features.
        """
        assess_batch = partial(_assess, self.weights, self.mean, self.spread)
        return text_function(assess_batch, "score double, attention array<float>")(text)


def passage_features(texts: pa.Array) -> Ragged:
    """A row of features for each passage. A text's words are dealt evenly to its passages."""
    words, distinct = split_words(texts)
    counts = np.maximum(1, -(-words.lengths // PASSAGE_WORDS))
    numbers = ranges(0, counts)
    text = numbers.owners()
    starts = words.offsets[text] + numbers.values * words.lengths[text] // counts[text]
    passages = Ragged(words.values, np.append(starts, len(words.values)))
    passage = passages.owners()

    def shares(owners: np.ndarray, kinds: np.ndarray, width: int) -> np.ndarray:
        table = np.bincount(owners * width + kinds, minlength=len(passages) * width)
        table = table.reshape(-1, width)
        return np.sqrt(table / np.maximum(1, table.sum(axis=1, keepdims=True)))

    spellings = Ragged.of_bytes(distinct)
    characters = spellings.holding(_character_groups()[spellings.values]).take(
        words.values
    )
    previous = np.roll(words.values, 1).astype(np.int64)
    previous[words.firsts] = len(distinct)
    word_pairs = _numbered(previous * len(distinct) + words.values)
    repetitions = (
        previous == words.values,
        _seen_before(passage * len(distinct) + words.values),
        _seen_before(words.owners() * len(word_pairs) + word_pairs),
    )
    columns = [
        shares(
            np.repeat(passage, characters.lengths), characters.values, _CHARACTER_KINDS
        ),
        shares(
            passage, np.minimum(characters.lengths, _LONGEST_WORD) - 1, _LONGEST_WORD
        ),
        *[shares(passage, repeated, 2)[:, 1] for repeated in repetitions],
        np.sqrt(passages.lengths / PASSAGE_WORDS),
    ]
    return numbers.holding(np.column_stack(columns).astype(np.float32))


def initial_weights(draw: np.random.Generator, features: int) -> Weights:
    return {
        "encoder": random_matrix(draw, features, _ENCODING),
        "encoder_bias": np.zeros(_ENCODING, np.float32),
        "signal": random_matrix(draw, _ENCODING, _ATTENTION),
        "gate": random_matrix(draw, _ENCODING, _ATTENTION),
        "attention": np.zeros(_ATTENTION, np.float32),
        "output": np.zeros(_ENCODING, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def attend(weights: Weights, bags: Ragged) -> Attended:
    """The forward pass over documents, each a non-empty bag of passages."""
    owners = bags.owners()
    encodings = np.tanh(bags.values @ weights["encoder"] + weights["encoder_bias"])
    signals = np.tanh(encodings @ weights["signal"])
    gates = _sigmoid(encodings @ weights["gate"])
    relevance = (signals * gates) @ weights["attention"]
    attention = np.exp(relevance - np.maximum.reduceat(relevance, bags.firsts)[owners])
    attention /= bags.holding(attention).sums()[owners]
    pooled = bags.holding(attention[:, None] * encodings).sums()
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return Attended(encodings, signals, gates, attention, pooled, scores)


def gradients(weights: Weights, bags: Ragged, targets: np.ndarray) -> Weights:
    """Of the documents' mean cross-entropy."""
    encodings, signals, gates, attention, pooled, scores = attend(weights, bags)
    owners = bags.owners()
    d_logits = (scores - targets) / len(bags)
    d_pooled = np.outer(d_logits, weights["output"])[owners]
    d_relevance = attention * (d_pooled * (encodings - pooled[owners])).sum(axis=1)
    d_gated = np.outer(d_relevance, weights["attention"])
    d_signals = d_gated * gates * (1 - signals**2)
    d_gates = d_gated * signals * gates * (1 - gates)
    d_encodings = attention[:, None] * d_pooled
    d_encodings += d_signals @ weights["signal"].T + d_gates @ weights["gate"].T
    d_encodings *= 1 - encodings**2
    return {
        "encoder": bags.values.T @ d_encodings,
        "encoder_bias": d_encodings.sum(axis=0),
        "signal": encodings.T @ d_signals,
        "gate": encodings.T @ d_gates,
        "attention": d_relevance @ (signals * gates),
        "output": d_logits @ pooled,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _sample(
    docs: DataFrame, labels: DataFrame, documents: int, passages: int
) -> pa.Table:
    features = text_function(_packed_features, "binary")
    labels = labels.select("doc_id", "label").dropna()
    draw = uniform_draw("doc_id")
    chosen = (
        shortlist(labels, draw, documents, labels.count())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(draw, "doc_id")
        .limit(documents)
    )
    so_far = Window.orderBy("draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with Scratch(docs.sparkSession, "quality-sample") as scratch:
        encoded = scratch.keep(
            docs.select("doc_id", "text")
            .join(broadcast(chosen), "doc_id")
            .withColumn("draw", xxhash64("doc_id", "text"))
            .dropDuplicates(["draw"])
            .select("draw", "label", features("text").alias("passages"))
        )
        fitting = (
            encoded.select("draw", (length("passages") / (4 * _FEATURES)).alias("size"))
            .where(col("size") <= passages)
            .orderBy("draw")
            .limit(documents)
            .withColumn("total", F.sum("size").over(so_far))
            .where(col("total") <= passages)
        )
        return (
            encoded.join(broadcast(fitting), "draw", "semi").toArrow().sort_by("draw")
        )


def _assess(
    weights: Weights, mean: np.ndarray, spread: np.ndarray, texts: pa.Array
) -> pa.Array:
    bags = passage_features(texts)
    result = attend(weights, bags.holding((bags.values - mean) / spread))
    columns = (
        pa.array(result.scores, pa.float64()),
        bags.holding(result.attention).to_lists(),
    )
    return pa.StructArray.from_arrays(columns, ["score", "attention"])


def _packed_features(texts: pa.Array) -> pa.Array:
    bags = passage_features(texts)
    return Ragged(bags.values.ravel(), bags.offsets * _FEATURES).to_binary()


def _character_groups() -> np.ndarray:
    groups = np.full(256, len(_CHARACTER_GROUPS), np.uint8)
    for number, characters in enumerate(_CHARACTER_GROUPS):
        groups[list(characters.encode())] = number
    return groups


def _numbered(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the distinct values, in the order in which they first come."""
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _seen_before(values: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(_numbered(values)), prepend=-1) == 0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
