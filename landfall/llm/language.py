"""Language identification for multilingual documents.

Each language is modelled as a distribution over the byte n-grams of words, estimated from all
labelled texts. A document is modelled as a mixture of languages. Expectation-maximisation (EM)
estimates the proportions from the word likelihoods, and languages are selected greedily, largest
proportion first, while the log-likelihood gain exceeds a penalty (based on Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents", 2014). An extra
component with a uniform n-gram distribution accounts for languages not seen in training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, map_filter, map_values

from landfall.llm.arrays import (
    MAX_BATCH_BYTES,
    Ragged,
    iter_bounded_batches,
    split_words,
)
from landfall.llm.corpus import make_text_udf

UNDETERMINED = "und"

# The model stores one float32 per language and bucket, so this caps its size at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.05

# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Words are weighted by length, in units of this many bytes, because some scripts have no spaces.
_WORD_BYTES = 6

# Lower bound on a word's likelihood in any language, relative to its most likely language.
_MIN_LIKELIHOOD = 1e-4

# Log-likelihood gain required to select another language, in addition to the BIC term.
_LANGUAGE_PENALTY = 8.0
_FULL_STEPS, _REFIT_STEPS = 8, 3

_PREDICTION_SCHEMA = "lang_pred string, score double, proportions map<string, double>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model. `log_probabilities` has one row per language, plus a final row for `und`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "LanguageModel":
        """Train on the (text, lang) rows whose label is not null or `und`. There may be none."""
        labelled = docs.select("text", "lang").where(col("lang") != UNDETERMINED)
        label_rows = (
            labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(label_rows) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        languages = tuple(sorted(row.lang for row in label_rows))
        totals = (
            labelled.mapInArrow(
                partial(_count_ngrams, languages), "cell long, grams long"
            )
            .groupBy("cell")
            .agg(F.sum("grams").alias("grams"))
            .toArrow()
        )
        counts = np.full((len(languages) + 1, _NUM_BUCKETS), _SMOOTHING, np.float32)
        counts.flat[totals["cell"].to_numpy()] += totals["grams"].to_numpy()
        return cls(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))

    def identify(self, text: Column | str) -> Column:
        """Return a (lang_pred, score, proportions) struct with the prediction for the whole text.

        `proportions` maps each selected language to its share of the text, with `und` for text in
        no known language. `lang_pred` is the known language with the largest share, with ties
        broken by name, and `score` is that share. Null texts and texts without letters get `und`
        with a score of 0, as do all texts if the model has no languages.
        """
        max_bytes = min(
            MAX_BATCH_BYTES, 4 * MAX_BATCH_BYTES // len(self.log_probabilities)
        )
        return make_text_udf(self._verdicts, _PREDICTION_SCHEMA, max_bytes)(text)

    def keep(
        self, docs: DataFrame, min_share: float, languages: Sequence[str] | None = None
    ) -> DataFrame:
        """Filter to rows where `languages` together make up at least `min_share` of the text.

        All columns are preserved. `languages` defaults to every language in the model.
        """
        allowed = list(self.languages if languages is None else languages)
        shares = map_filter(
            self.identify("text").proportions, lambda lang, _: lang.isin(allowed)
        )
        total_share = aggregate(map_values(shares), lit(0.0), lambda acc, x: acc + x)
        return docs.where(total_share >= min_share)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        words, vocab = _extract_alphabetic_words(texts)
        log_probs = np.zeros((len(self.log_probabilities), len(vocab)), np.float32)
        for ngrams in _hash_ngrams(vocab):
            for lang_idx, bucket_log_probs in enumerate(self.log_probabilities):
                log_probs[lang_idx] += ngrams.holding(
                    bucket_log_probs[ngrams.values]
                ).sums()
        # Each n-gram length covers the whole word, so average over lengths to avoid overcounting.
        ratios = (
            np.exp((log_probs - log_probs.max(axis=0)) / _MAX_NGRAM_LENGTH)
            + _MIN_LIKELIHOOD
        )
        inference = MixtureInference(
            ratios, (vocab.lengths / _WORD_BYTES).astype(np.float32)
        )

        nonempty = np.flatnonzero(words.lengths)
        shares = np.zeros((len(texts), len(log_probs)))
        best = np.full(len(texts), len(log_probs) - 1)
        scores = np.zeros(len(texts))
        if len(nonempty) and self.languages:
            shares[nonempty], full_shares = inference.select(words.take(nonempty))
            best[nonempty] = (shares[nonempty] + 1e-9 * full_shares)[:, :-1].argmax(
                axis=1
            )
            scores[nonempty] = shares[nonempty, best[nonempty]].clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        selected = Ragged.of_lengths(
            np.nonzero(shares)[1], np.count_nonzero(shares, axis=1)
        )
        proportions = pa.MapArray.from_arrays(
            selected.offsets.astype(np.int32),
            labels.take(selected.values),
            pa.array(shares[shares > 0]),
        )
        return pa.StructArray.from_arrays(
            [labels.take(best), pa.array(scores), proportions],
            ["lang_pred", "score", "proportions"],
        )


@dataclass(frozen=True)
class MixtureInference:
    """Fits mixtures to documents encoded as word ids. `likelihoods` is (components, words)."""

    likelihoods: np.ndarray
    weights: np.ndarray

    def select(self, docs: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's proportions over its selected components and over all of them."""
        num_components = len(self.likelihoods)
        full_shares, _ = self.maximise(
            docs, np.ones((len(docs), num_components)), _FULL_STEPS
        )
        rank = np.argsort(np.argsort(-full_shares, axis=1, kind="stable"), axis=1)
        penalty = _LANGUAGE_PENALTY + 0.5 * np.log(docs.lengths)
        selected_shares, log_lik = self.maximise(docs, rank == 0, steps=0)
        active = np.arange(len(docs))
        for num_selected in range(2, num_components + 1):
            initial_shares = (full_shares[active] + 1e-3) * (
                rank[active] < num_selected
            )
            shares, new_log_lik = self.maximise(
                docs.take(active), initial_shares, _REFIT_STEPS
            )
            improved = new_log_lik - log_lik[active] > penalty[active]
            active = active[improved]
            if not len(active):
                break
            selected_shares[active], log_lik[active] = (
                shares[improved],
                new_log_lik[improved],
            )
        return selected_shares, full_shares

    def maximise(
        self, docs: Ragged, initial_shares: np.ndarray, steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `steps` EM iterations and return each document's proportions and log-likelihood."""
        likelihoods = self.likelihoods.take(docs.values, axis=1)
        weights = self.weights[docs.values]
        shares = initial_shares.T.astype(np.float32)
        for step in range(steps + 1):
            shares /= shares.sum(axis=0)
            joint = np.repeat(shares, docs.lengths, axis=1)
            joint *= likelihoods
            marginal = joint.sum(axis=0)
            if step < steps:
                joint *= weights / marginal
                shares = np.add.reduceat(joint, docs.firsts, axis=1)
        return (
            shares.T.astype(np.float64),
            docs.holding(weights * np.log(marginal)).sums(),
        )


def _extract_alphabetic_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return per-text ids of words containing letters, and a lowercase, letters-only vocabulary."""
    words, raw_vocab = split_words(texts)
    vocab = Ragged.of_bytes(
        pc.utf8_lower(pc.replace_substring_regex(raw_vocab, r"\PL+", ""))
    )
    return words.where(vocab.lengths[words.values] > 0), vocab


def _hash_ngrams(vocab: Ragged) -> Iterator[Ragged]:
    """Yield the n-gram hash buckets of each space-padded word, one n-gram length at a time."""
    padded = vocab.prepended(ord(" ")).appended(ord(" "))
    ngrams = np.zeros(len(padded.values), np.uint32)
    for _ in range(_MAX_NGRAM_LENGTH):
        prefixes = np.roll(ngrams, 1)
        prefixes[padded.firsts] = 0
        ngrams = prefixes << 8 | padded.values
        yield padded.holding(
            ((ngrams * _HASH_FACTOR) >> (32 - _BUCKET_BITS)).astype(np.intp)
        )


def _count_ngrams(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in iter_bounded_batches(batches, limit=2 * MAX_BATCH_BYTES):
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            words, vocab = _extract_alphabetic_words(texts)
            freqs = np.bincount(words.values, minlength=len(vocab))
            counts = counts_by_language.setdefault(language, np.zeros(_NUM_BUCKETS))
            for ngrams in _hash_ngrams(vocab):
                counts += np.bincount(
                    ngrams.values, np.repeat(freqs, ngrams.lengths), _NUM_BUCKETS
                )
    for language, counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(counts)
        cells = languages.index(language) * _NUM_BUCKETS + nonzero_buckets
        yield pa.record_batch(
            {"cell": cells, "grams": counts[nonzero_buckets].astype(np.int64)}
        )
