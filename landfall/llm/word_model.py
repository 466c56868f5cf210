"""Text scoring with a hidden Markov language model trained on the full corpus.

Texts are tokenized into ASCII-lowercased words followed by an end token; a null or empty text has
only the end token. Expected counts per word and state are stored in a table that is hash-bucketed
by word, and each block of texts looks up only the words it contains. Only the transitions, the
state totals and the frequent-word vocabulary are sent to every task.

The counts that the blocks fetch and return are several times larger than their texts. Blocks are
therefore processed in a few sequential waves, and each wave's shuffle files are cleaned up before
the next one starts. An iteration shuffles nothing else: the tokens, the per-block word lists and
the count table are stored pre-partitioned for the tasks that read them. A task keeps one block's
word counts in memory and streams the block's tokens in batches.

Frequent words are smoothed towards the corpus distribution. A state's remaining probability mass is
split among all other words by their add-one counts in that state, reserving some for unseen words.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from landfall.llm.arrays import (
    Ragged,
    iter_bounded_batches,
    hash_words,
    ragged_arange,
    release_memory,
    slice_by_weight,
    split_words,
)
from landfall.llm.corpus import SMALL_BUFFER_SETTINGS
from landfall.llm.hmm import HiddenMarkovModel
from landfall.llm.parcels import (
    CHUNK_SCHEMA,
    WHOLE,
    TableChunk,
    Tasks,
    ChunkProcessor,
    split_into_chunks,
    joined,
    deserialize_chunks,
    serialize_chunks,
    replace_chunk_rows,
)
from landfall.session import default_setting
from landfall.storage.workspace import Scratch, materialize, new_temp_location

# Words are never empty, so the empty string is safe to use as the end token.
END_TOKEN = ""

STATES, ITERATIONS = 16, 5

# Only vocabulary words get state-specific initial emissions; the rest diverge during training.
# They are selected from up to eight times as many candidates, subject to a length limit in bytes.
MAX_VOCABULARY_SIZE = (1 << 15) - 1
_LISTED_PER_FREQUENT, _LONGEST_LISTED_WORD = 8, 64

# Longer texts are split into several training sequences to bound the backward pass's memory use.
_MAX_TRAINING_SEQUENCE_LENGTH = 512
_TOKENS_PER_EXPECTATION = 1 << 19

_BLOCK_BYTES = 28 << 20
_TEXT_BYTES_PER_BUCKET = 12 << 20
_BYTES_PER_LOOKUP = 8 << 20
_BUCKETS_PER_CORE = 8
_ENCODED_BYTES_PER_TASK = 8 << 20
_WORDS_AT_ONCE = 2048

# A task handles the same buckets in every step; its memory peaks when merging all waves' sums.
_BUCKETS_PER_TASK = 4

# All blocks run in a single wave if their total size is at most _SINGLE_WAVE_BYTES.
_WAVES, _SINGLE_WAVE_BYTES = 4, 24 << 20

# Each chunk is a large row, so the default Parquet reader batch size would load an entire file.
_LOW_MEMORY_SETTINGS = {
    **SMALL_BUFFER_SETTINGS,
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Pseudocounts per state, following the corpus distribution, so that no word has zero probability.
_PRIOR_TOKENS = 2000

_SCORE_FIELDS = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

# Returns one row per requested word, given the stored chunks of the words' bucket.
LookupFunction = Callable[[pa.ChunkedArray, list[TableChunk]], pa.Table]


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words and their counts, plus the corpus's token and distinct-word totals."""

    words: pa.Array
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def weights(self) -> np.ndarray:
        """Add-one counts per frequent word, then the total for the rest, plus one for unseen words."""
        return np.append(
            self.counts + 1, self.tokens + self.distinct + 1 - (self.counts + 1).sum()
        )

    @property
    def prior(self) -> np.ndarray:
        return _PRIOR_TOKENS * self.weights[:, None] / self.weights.sum()

    def places(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()


@dataclass(frozen=True)
class StateTotals:
    """Expected counts per state: starts, transitions from each state, frequent and rare tokens."""

    vocabulary: Vocabulary
    totals: np.ndarray

    def model_for(self, words: pa.Table, dtype: type = np.float32) -> HiddenMarkovModel:
        """Run the M-step, computing emissions only for the given (place, counts) rows."""
        transitions, (frequent, rare) = self.totals[:-2] + 1, self.totals[-2:]
        transitions = (transitions / transitions.sum(axis=1, keepdims=True)).astype(
            dtype
        )
        prior = self.vocabulary.prior
        total = frequent + rare + _PRIOR_TOKENS
        # Split the add-one pseudocount across states in proportion to their rare-token counts.
        scale = np.divide(rare.sum(), rare, out=np.zeros_like(rare), where=rare > 0)
        weight = np.where(rare > 0, 0, -rare.sum()) + self.vocabulary.weights[-1]
        emissions = np.empty((len(words), len(rare)), dtype)
        offset = 0
        for batch in words.to_batches(_WORDS_AT_ONCE):
            counts = _counts_to_numpy(batch)
            vocab_indices = batch["place"].to_numpy()
            frequent_rows = np.flatnonzero(vocab_indices < len(self.vocabulary.words))
            smoothed = (counts * scale + 1) * ((rare + prior[-1]) / weight)
            smoothed[frequent_rows] = (
                counts[frequent_rows] + prior[vocab_indices[frequent_rows]]
            )
            emissions[offset : offset + len(batch)] = smoothed / total
            offset += len(batch)
        return HiddenMarkovModel(transitions[0], transitions[1:], emissions)


@dataclass(frozen=True)
class WordModel:
    """A trained model whose `word_counts` holds bucketed chunks of (word, uses, counts by state).

    The chunks are stored pre-partitioned for the `lookups` tasks.
    """

    word_counts: DataFrame
    buckets: int
    states: StateTotals
    lookups: Tasks

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = STATES,
        iterations: int = ITERATIONS,
        frequent_words: int = MAX_VOCABULARY_SIZE,
    ) -> "WordModel":
        """Count the words in the `text` column, then run Baum-Welch over all rows.

        Rows are not deduplicated. If the input is empty, every text gets probability 1.
        """
        if iterations < 1:
            raise ValueError("Training takes at least one iteration")
        spark = docs.sparkSession
        texts = docs.select("text")
        (text_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
        cores = spark.sparkContext.defaultParallelism
        num_buckets = max(
            _BUCKETS_PER_CORE * cores, (text_bytes or 0) // _TEXT_BYTES_PER_BUCKET
        )
        lookups = Tasks.of(spark, num_buckets // _BUCKETS_PER_TASK)
        with (
            _low_memory_settings(spark),
            Scratch(spark, "words") as scratch,
            Scratch(spark, "word-counts") as counts_dir,
        ):
            dictionary, waves = _partition_corpus(texts, num_buckets, lookups, scratch)
            frequencies = dictionary.mapInArrow(_unpack, "word string, uses long")
            vocabulary = _build_vocabulary(frequencies, frequent_words)
            table, lookup_fn = dictionary, partial(_lookup_indices_by_id, vocabulary)
            build_model = partial(_initialize_model, vocabulary, states)
            for _ in range(iterations):
                with Scratch(spark, "word-sums") as sums_dir:
                    e_step, sums = (
                        partial(_run_expectation_step, vocabulary, build_model),
                        [],
                    )
                    for wave in waves:
                        expected_counts = wave.with_answers(
                            lookups, table, lookup_fn
                        ).apply(e_step)
                        shuffled = lookups.sent(expected_counts, col("bucket"))
                        sums.append(
                            _map_buckets(
                                lookups,
                                [shuffled],
                                _sum_bucket_counts,
                                sums_dir.location(),
                            )
                        )
                    counts_dir.clear()
                    table = _map_buckets(
                        lookups, sums, _sum_bucket_counts, counts_dir.location()
                    )
                chunks = [
                    *deserialize_chunks(
                        table.where(col("bucket") == WHOLE).toArrow().to_batches()
                    )
                ]
                totals = (
                    _counts_to_numpy(joined(chunks))
                    if chunks
                    else np.zeros((states + 3, states))
                )
                state_totals = StateTotals(vocabulary, totals)
                lookup_fn, build_model = _lookup_counts_by_id, state_totals.model_for
            inputs = [dictionary, table.where(col("bucket") != WHOLE)]
            word_counts = _map_buckets(
                lookups, inputs, _decode_word_ids, new_temp_location(spark, "words")
            )
        return cls(word_counts, num_buckets, state_totals, lookups)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for each row.

        `score` is the log10 probability of the full text, and `base_score` is the same under an
        add-one unigram model. IDs may be null or duplicated, columns other than doc_id and text
        are ignored, and empty input produces an empty result.
        """
        docs = docs.select("doc_id", "text")
        state_totals = self.states
        schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_SCORE_FIELDS)])
        with (
            _low_memory_settings(docs.sparkSession),
            Scratch(docs.sparkSession, "word-scores") as scratch,
        ):
            blocks = docs.mapInArrow(partial(_encode, self.buckets), CHUNK_SCHEMA)
            waves, request_bytes = _split_into_waves(
                _write_partitions(blocks, scratch), self.buckets
            )
            num_salts = 1 + request_bytes // (
                len(waves) * self.buckets * _BYTES_PER_LOOKUP
            )
            lookups, table = self._in_ways(num_salts)
            lookup_fn = partial(_lookup_counts_by_word, state_totals)
            scores = []
            for wave in waves:
                enriched = wave.sent(lookups, num_salts).with_answers(
                    lookups, table, lookup_fn
                )
                scored = enriched.apply(partial(_score_block, state_totals), schema)
                scores.append(materialize(scored, "word-scores"))
        return reduce(DataFrame.union, scores)

    def _in_ways(self, num_salts: int) -> tuple[Tasks, DataFrame]:
        """Return the lookup tasks and word counts, with each bucket replicated once per salt."""
        if num_salts == 1:
            return self.lookups, self.word_counts
        lookups = Tasks.of(self.word_counts.sparkSession, num_salts * len(self.lookups))
        replicated = self.word_counts.withColumn(
            "way", explode(lit([*range(num_salts)]))
        )
        return lookups, lookups.sent(
            replicated, col("way") * self.buckets + col("bucket")
        )


@dataclass(frozen=True)
class _Wave:
    """A group of blocks processed together by `tasks`. `number` identifies each block."""

    words: DataFrame
    rows: DataFrame
    buckets: int
    number: Column
    tasks: Tasks

    def stored(self, lookups: Tasks, scratch: Scratch) -> "_Wave":
        """Persist the words and rows pre-partitioned, so repeated passes need not shuffle them."""
        words = lookups.stored(self.words, col("bucket"), scratch.location())
        rows = self.tasks.stored(self.rows, self.number, scratch.location())
        return replace(self, words=words, rows=rows)

    def sent(self, lookups: Tasks, num_salts: int) -> "_Wave":
        """Repartition for a single pass, spreading each bucket's lookups over `num_salts` salts."""
        salt = pmod(F.hash("block"), lit(num_salts))
        words = lookups.sent(self.words, salt * self.buckets + col("bucket"))
        return replace(self, words=words, rows=self.tasks.sent(self.rows, self.number))

    def with_answers(
        self, lookups: Tasks, table: DataFrame, answer: LookupFunction
    ) -> "_Wave":
        """Look up each block's words in `table`. Both must be partitioned for `lookups`."""
        lookup_df = table.where(col("bucket") != WHOLE).withColumn("block", lit(WHOLE))
        results = lookups.by_group(
            [self.words, lookup_df], partial(_serve_lookups, answer)
        )
        return replace(self, words=self.tasks.sent(results, self.number))

    def apply(
        self, processor: ChunkProcessor, schema: StructType | str = CHUNK_SCHEMA
    ) -> DataFrame:
        return self.tasks.by_group([self.words, self.rows], processor, schema)


@contextmanager
def _low_memory_settings(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in _LOW_MEMORY_SETTINGS.items():
            stack.enter_context(default_setting(spark, name, value))
        yield


def _build_vocabulary(counts: DataFrame, size: int) -> Vocabulary:
    """Select the most frequent words, using a frequency histogram to avoid a distributed sort."""
    num_tokens = num_distinct = 0
    min_freq = math.inf
    for freq, words in sorted(counts.groupBy("uses").count().collect(), reverse=True):
        num_tokens = num_tokens + freq * words
        num_distinct = num_distinct + words
        if num_distinct <= size * _LISTED_PER_FREQUENT:
            min_freq = freq
    is_candidate = (col("uses") >= min_freq) & (
        octet_length("word") <= _LONGEST_LISTED_WORD
    )
    ranked = (
        counts.where(is_candidate)
        .toArrow()
        .sort_by([("uses", "descending"), ("word", "ascending")])
    )
    words = ranked["word"][:size].combine_chunks()
    freq = ranked["uses"][:size].to_numpy()
    return Vocabulary(words, freq, num_tokens, num_distinct)


def _initialize_model(
    vocabulary: Vocabulary, states: int, words: pa.Table
) -> HiddenMarkovModel:
    prior = np.vstack([np.ones((states + 1, 1)), vocabulary.prior])
    # Random states with strong self-transitions converge quickly to languages and registers.
    counts = prior * np.random.default_rng(0).lognormal(size=(len(prior), states))
    counts[1 : states + 1] += 8 * states * np.eye(states)
    model = HiddenMarkovModel.of_counts(counts)
    # A rare word's share of the last row is initially the same in every state, so it cancels out.
    start, transitions, emissions = (
        probs.astype(np.float32)
        for probs in (model.start, model.transitions, model.emissions)
    )
    return HiddenMarkovModel(
        start, transitions, emissions.take(words["place"].to_numpy(), axis=0)
    )


def _partition_corpus(
    texts: DataFrame, num_buckets: int, lookups: Tasks, scratch: Scratch
) -> tuple[DataFrame, list[_Wave]]:
    """Return the (word, uses) dictionary and the waves, stored pre-partitioned for their tasks."""
    with Scratch(texts.sparkSession, "numbered-words") as staging:
        chunks = _encode_texts(texts, num_buckets, lookups, staging)
        dictionary = lookups.stored(
            _select_partitions(chunks, [WHOLE]), col("bucket"), scratch.location()
        )
        return dictionary, [
            wave.stored(lookups, scratch)
            for wave in _split_into_waves(chunks, num_buckets)[0]
        ]


def _encode_texts(
    texts: DataFrame, num_buckets: int, lookups: Tasks, scratch: Scratch
) -> DataFrame:
    """Build each bucket's (word, uses) dictionary and encode the blocks' words as dictionary IDs."""
    with Scratch(texts.sparkSession, "spelled-words") as staging:
        blocks = staging.keep(
            texts.mapInArrow(partial(_encode, num_buckets), CHUNK_SCHEMA)
        )
        has_words = col("bucket") != WHOLE
        words = lookups.by_group(
            [lookups.sent(blocks.where(has_words), col("bucket"))], _assign_word_ids
        )
        return _write_partitions(words.union(blocks.where(~has_words)), scratch)


def _write_partitions(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Write chunks partitioned by `shelf`: one partition per wave for words, then one for rows."""
    wave = pmod(shiftright("block", 32) + col("block"), _WAVES)
    partition = when(col("block") == WHOLE, WHOLE).when(
        col("bucket") == WHOLE, _WAVES + wave
    )
    return scratch.keep_partitioned(
        chunks.withColumn("shelf", partition.otherwise(wave)), "shelf"
    )


def _select_partitions(chunks: DataFrame, partitions: list[int]) -> DataFrame:
    return chunks.where(col("shelf").isin(partitions)).drop("shelf")


def _split_into_waves(chunks: DataFrame, num_buckets: int) -> tuple[list[_Wave], int]:
    """Return the waves and the total size of their word lookup requests in bytes."""
    size = F.length("content")
    partition = shiftright("block", 32)
    aggregates = (
        F.sum(size),
        F.sum(when(col("bucket") != WHOLE, size)),
        F.max(partition),
    )
    stats = chunks.where(col("shelf") != WHOLE).agg(*aggregates).first()
    total, request_bytes, max_id = (value or 0 for value in stats)
    groups = (
        [[wave] for wave in range(_WAVES)]
        if total > _SINGLE_WAVE_BYTES
        else [[*range(_WAVES)]]
    )
    # The n-th blocks of consecutive partitions are assigned to consecutive waves.
    block_index = col("block") % (1 << 32) * (max_id // len(groups) + 1) + floor(
        partition / len(groups)
    )
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(cores, max_id // len(groups) + 1),
        total // (len(groups) * _ENCODED_BYTES_PER_TASK),
    )
    tasks = Tasks.of(chunks.sparkSession, num_tasks)
    waves = []
    for group in groups:
        rows = _select_partitions(chunks, [_WAVES + wave for wave in group])
        waves.append(
            _Wave(
                _select_partitions(chunks, group), rows, num_buckets, block_index, tasks
            )
        )
    return waves, request_bytes


def _map_buckets(
    lookups: Tasks, inputs: list[DataFrame], processor: ChunkProcessor, location: str
) -> DataFrame:
    """Apply `processor` to each bucket and persist the result with the same partitioning."""
    return lookups.stored(lookups.by_group(inputs, processor), col("bucket"), location)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in deserialize_chunks(batches):
        yield from chunk.rows.to_batches()


def _split_block_messages(
    chunks: Iterator[TableChunk],
) -> tuple[list[TableChunk], Iterator[TableChunk]]:
    """Return a block's word chunks and, lazily, its row chunks, whose `tokens` index the words."""
    groups = groupby(chunks, lambda chunk: chunk.bucket == WHOLE)
    return list(next(groups)[1]), next(groups)[1]


def _split_bucket_messages(
    chunks: Iterator[TableChunk],
) -> tuple[list[TableChunk], list[TableChunk]]:
    """Split a bucket's chunks into shared (block is WHOLE) and per-block chunks."""
    shared, per_block = [], []
    for chunk in chunks:
        (shared if chunk.block == WHOLE else per_block).append(chunk)
    return shared, per_block


def _counts_to_numpy(words: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(words["counts"]).to_numpy().reshape(len(words), -1)


def _counts_to_arrow(counts: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(counts.ravel(), counts.shape[1])


def _tokenize(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    tokens, dictionary = split_words(pc.ascii_lower(texts))
    end_token = pa.array([END_TOKEN], dictionary.type)
    return tokens.appended(len(dictionary)), pa.concat_arrays([dictionary, end_token])


def _encode(
    num_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of rows with texts encoded as token IDs, plus each block's (word, uses)."""
    block_id = TaskContext.get().partitionId() << 32
    buffer = []
    size = 0
    for batch in iter_bounded_batches(batches):
        other_cols = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        # Copy the columns, since a slice would keep the batch's texts in memory.
        other_cols = {
            name: pa.concat_arrays([column]) for name, column in other_cols.items()
        }
        buffer.append((other_cols, *_tokenize(batch["text"])))
        size += batch.nbytes
        if size >= _BLOCK_BYTES:
            yield from serialize_chunks(
                _build_block_messages(block_id, num_buckets, buffer)
            )
            block_id, buffer, size = block_id + 1, [], 0
    if buffer:
        yield from serialize_chunks(
            _build_block_messages(block_id, num_buckets, buffer)
        )
    del buffer
    release_memory()


def _build_block_messages(
    block_id: int, num_buckets: int, batches: list[tuple[dict, Ragged, pa.Array]]
) -> Iterator[TableChunk]:
    """Yield chunks for (other columns, tokens, words) batches, merging their word dictionaries."""
    encoded = pa.concat_arrays([words for *_, words in batches]).dictionary_encode()
    release_memory()
    bucket_ids = (hash_words(encoded.dictionary) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    word_ids = np.empty(len(order), np.int32)
    word_ids[order] = np.arange(len(order))
    word_ids = word_ids[encoded.indices.to_numpy()]
    frequencies = np.zeros(len(order), np.int32)
    offset = 0
    for other_cols, tokens, words in batches:
        id_map, word_ids = np.split(word_ids, [len(words)])
        frequencies[id_map] += np.bincount(tokens.values)
        rows = pa.table(
            {**other_cols, "tokens": tokens.holding(id_map[tokens.values]).to_lists()}
        )
        yield TableChunk(block_id, WHOLE, offset, rows)
        offset += len(rows)
    words = pa.table({"word": encoded.dictionary.take(order), "uses": frequencies})
    bucket_ranges = np.unique(bucket_ids[order], return_index=True, return_counts=True)
    for bucket, start, length in zip(*bucket_ranges):
        yield from split_into_chunks(block_id, int(bucket), words.slice(start, length))


def _assign_word_ids(chunks: Iterator[TableChunk]) -> Iterator[pa.RecordBatch]:
    """Return a bucket's (word, uses) dictionary and its chunks with words replaced by their IDs."""
    chunks = list(chunks)
    rows = joined(chunks)
    words = rows["word"].combine_chunks().dictionary_encode()
    frequencies = np.bincount(words.indices.to_numpy(), rows["uses"].to_numpy()).astype(
        np.int64
    )
    dictionary = pa.table({"word": words.dictionary, "uses": frequencies})
    encoded = replace_chunk_rows(chunks, pa.table({"word": words.indices}))
    return serialize_chunks(
        [*split_into_chunks(WHOLE, chunks[0].bucket, dictionary), *encoded]
    )


def _serve_lookups(
    answer: LookupFunction, chunks: Iterator[TableChunk]
) -> Iterator[pa.RecordBatch]:
    stored, requests = _split_bucket_messages(chunks)
    if requests:
        yield from serialize_chunks(
            replace_chunk_rows(requests, answer(joined(requests)["word"], stored))
        )


def _lookup_indices_by_id(
    vocabulary: Vocabulary, words: pa.ChunkedArray, stored: list[TableChunk]
) -> pa.Table:
    vocab_indices = vocabulary.places(joined(stored)["word"])
    return pa.table({"word": words, "place": vocab_indices[words.to_numpy()]})


def _lookup_counts_by_id(words: pa.ChunkedArray, stored: list[TableChunk]) -> pa.Table:
    table, word_ids = joined(stored), words.to_numpy()
    vocab_indices = table["place"].to_numpy()[word_ids]
    counts = _counts_to_numpy(table).take(word_ids, axis=0)
    return pa.table(
        {"word": word_ids, "place": vocab_indices, "counts": _counts_to_arrow(counts)}
    )


def _lookup_counts_by_word(
    state_totals: StateTotals, words: pa.ChunkedArray, stored: list[TableChunk]
) -> pa.Table:
    """Return (place, uses, counts) for each word; `uses` and `counts` are 0 for unseen words."""
    frequencies = np.zeros(len(words), np.int64)
    counts = np.zeros((len(words), state_totals.totals.shape[1]), np.float32)
    if stored:
        table = joined(stored)
        word_ids = pc.index_in(words, table["word"]).fill_null(-1).to_numpy()
        is_known = word_ids >= 0
        frequencies[is_known] = table["uses"].to_numpy()[word_ids[is_known]]
        counts[is_known] = _counts_to_numpy(table).take(word_ids[is_known], axis=0)
    vocab_indices = state_totals.vocabulary.places(words)
    return pa.table(
        {
            "place": vocab_indices,
            "uses": frequencies,
            "counts": _counts_to_arrow(counts),
        }
    )


def _run_expectation_step(
    vocabulary: Vocabulary,
    build_model: Callable[[pa.Table], HiddenMarkovModel],
    chunks: Iterator[TableChunk],
) -> Iterator[pa.RecordBatch]:
    """Compute a block's expected counts for each word and for each row of `StateTotals`."""
    word_chunks, row_chunks = _split_block_messages(chunks)
    words = joined(word_chunks)
    model = build_model(words)
    # Copy the columns, since the originals would keep the fetched counts in memory.
    words = pa.table(
        {name: pa.concat_arrays(words[name].chunks) for name in ("word", "place")}
    )
    word_chunks = list(replace_chunk_rows(word_chunks, words))
    release_memory()
    is_frequent = words["place"].to_numpy() < len(vocabulary.words)
    totals, counts = _compute_expected_counts(
        model, map(_get_training_sequences, row_chunks), is_frequent
    )
    row_ids = np.arange(len(totals))
    totals_table = pa.table(
        {"word": row_ids, "place": row_ids, "counts": _counts_to_arrow(totals)}
    )
    count_chunks = replace_chunk_rows(
        word_chunks, words.append_column("counts", _counts_to_arrow(counts))
    )
    return serialize_chunks(
        [TableChunk(word_chunks[0].block, WHOLE, 0, totals_table), *count_chunks]
    )


def _get_training_sequences(chunk: TableChunk) -> Ragged:
    """Return a chunk's token sequences, splitting any that exceed the maximum training length."""
    tokens = Ragged.of_lists(chunk.rows["tokens"].combine_chunks())
    splits = ragged_arange(0, -(-tokens.lengths // _MAX_TRAINING_SEQUENCE_LENGTH))
    starts = (
        tokens.offsets[splits.owners()] + splits.values * _MAX_TRAINING_SEQUENCE_LENGTH
    )
    return Ragged(tokens.values, np.append(starts, len(tokens.values)))


def _compute_expected_counts(
    model: HiddenMarkovModel, parts: Iterable[Ragged], is_frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    emission_counts = np.zeros_like(model.emissions)

    def accumulate_batch(sequences: Ragged) -> np.ndarray:
        word_ids, sequences = _reindex_symbols(sequences, len(emission_counts))
        batch_model = replace(model, emissions=model.emissions.take(word_ids, axis=0))
        transitions, counts = np.split(
            batch_model.expected_counts(sequences), [1 + len(model.start)]
        )
        sums = counts.astype(emission_counts.dtype, order="C")
        sums += emission_counts.take(word_ids, axis=0)
        emission_counts[word_ids] = sums
        return np.vstack(
            [
                transitions,
                is_frequent[word_ids] @ counts,
                ~is_frequent[word_ids] @ counts,
            ]
        )

    return sum(map(accumulate_batch, _batch_sequences(parts))), emission_counts


def _sum_bucket_counts(chunks: Iterator[TableChunk]) -> Iterator[pa.RecordBatch]:
    """Sum a bucket's counts per word in block order, and emit them under the first block's ID."""
    chunks = list(chunks)
    rows = joined(chunks)
    batches = rows.to_batches(_WORDS_AT_ONCE)
    size = pc.max(rows["word"]).as_py() + 1
    first_counts = _counts_to_numpy(batches[0])
    sums = np.zeros((size, first_counts.shape[1]))
    vocab_indices = np.full(size, -1, np.int32)
    for batch in batches:
        word_ids = batch["word"].to_numpy()
        sums[word_ids] = sums.take(word_ids, axis=0) + _counts_to_numpy(batch)
        vocab_indices[word_ids] = batch["place"].to_numpy()
    seen_ids = np.flatnonzero(vocab_indices >= 0).astype(np.int32)
    counts = _counts_to_arrow(sums.astype(first_counts.dtype).take(seen_ids, axis=0))
    aggregated = pa.table(
        {"word": seen_ids, "place": vocab_indices[seen_ids], "counts": counts}
    )
    return serialize_chunks(
        split_into_chunks(chunks[0].block, chunks[0].bucket, aggregated)
    )


def _decode_word_ids(chunks: Iterator[TableChunk]) -> Iterator[pa.RecordBatch]:
    dictionary, counts = _split_bucket_messages(chunks)
    words = joined(dictionary).append_column("counts", joined(counts)["counts"])
    return serialize_chunks(split_into_chunks(WHOLE, dictionary[0].bucket, words))


def _batch_sequences(parts: Iterable[Ragged]) -> Iterator[Ragged]:
    """Regroup the sequences of all parts into batches sized for the E-step."""
    pending = Ragged.of_rows([], np.int32)
    for part in parts:
        combined = pending.followed_by(part)
        for batch_slice in slice_by_weight(combined.lengths, _TOKENS_PER_EXPECTATION):
            offsets = combined.offsets[batch_slice.start : batch_slice.stop + 1]
            pending = Ragged(
                combined.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            if batch_slice.stop < len(combined):
                yield pending
    yield pending


def _reindex_symbols(sequences: Ragged, num_symbols: int) -> tuple[np.ndarray, Ragged]:
    """Return the symbol IDs in use and the sequences re-encoded as indices into those IDs."""
    id_map = np.zeros(num_symbols, np.int32)
    id_map[sequences.values] = 1
    used_ids = np.flatnonzero(id_map > 0)
    id_map[used_ids] = np.arange(len(used_ids))
    return used_ids, sequences.holding(id_map[sequences.values])


def _score_block(
    state_totals: StateTotals, chunks: Iterator[TableChunk]
) -> list[pa.RecordBatch]:
    words, rows = _split_block_messages(chunks)
    words = joined(words).combine_chunks()
    release_memory()
    rows = joined(rows).combine_chunks()
    release_memory()
    tokens = Ragged.of_lists(rows["tokens"].chunk(0))
    frequencies = words["uses"].to_numpy()
    log_probs = np.log10((frequencies + 1) / state_totals.vocabulary.weights.sum())
    num_known, (base_scores, scores) = np.empty(len(rows), np.int64), np.empty(
        (2, len(rows))
    )
    # Scoring is vectorized across texts, so batching by length minimizes the number of steps.
    by_length = np.argsort(tokens.lengths, kind="stable")
    for batch_slice in slice_by_weight(
        tokens.lengths[by_length], _TOKENS_PER_EXPECTATION
    ):
        row_ids = by_length[batch_slice]
        word_ids, texts = _reindex_symbols(tokens.take(row_ids), len(words))
        num_known[row_ids] = texts.where(
            (frequencies[word_ids] > 0)[texts.values]
        ).lengths
        base_scores[row_ids] = texts.holding(log_probs[word_ids][texts.values]).sums()
        scores[row_ids] = state_totals.model_for(
            words.take(word_ids), np.float64
        ).log10_likelihoods(texts)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": tokens.lengths,
            "n_known": num_known,
            "train_tokens": np.full(
                len(rows), state_totals.vocabulary.tokens, np.int64
            ),
            "base_score": base_scores,
            "score": scores,
        }
    ).to_batches()
