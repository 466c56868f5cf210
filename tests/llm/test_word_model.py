import math
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise, product
from operator import length_hint
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from landfall.llm import word_model
from landfall.llm.arrays import Ragged
from landfall.llm.hmm import HiddenMarkovModel
from landfall.llm.parcels import (
    CHUNK_SCHEMA,
    WHOLE,
    TableChunk,
    Tasks,
    serialize_chunks,
)
from landfall.llm.word_model import WordModel
from landfall.storage.workspace import Scratch
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, create_df, collect_rows

STATES, SYMBOLS = 3, 4
SEQUENCES = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 3]]


def tokens(text):
    return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), b""]


@pytest.fixture
def chain():
    counts = np.random.default_rng(10).random((1 + STATES + SYMBOLS, STATES))
    return HiddenMarkovModel.of_counts(counts)


def test_likelihoods_and_counts_equal_sums_over_all_paths(chain):
    likelihoods = []
    counts = np.zeros((1 + STATES + SYMBOLS, STATES))
    for symbols in SEQUENCES:
        path_probs = {
            path: chain.start[path[0]]
            * math.prod(chain.transitions[transition] for transition in pairwise(path))
            * chain.emissions[symbols, path].prod()
            for path in product(range(STATES), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(1 + STATES + s for s in symbols),
            ]
            np.add.at(counts, (row_indices, path + path), prob / likelihoods[-1])
    sequences = Ragged.of_rows(SEQUENCES, int)
    assert chain.log10_likelihoods(sequences) == pytest.approx(np.log10(likelihoods))
    assert chain.expected_counts(sequences) == pytest.approx(counts)


def test_each_em_iteration_increases_likelihood(chain):
    sequences = Ragged.of_rows([*SEQUENCES, [0, 1, 2] * 500], int)
    log_likelihoods = []
    for _ in range(6):
        log_likelihoods.append(chain.log10_likelihoods(sequences).sum())
        chain = HiddenMarkovModel.of_counts(chain.expected_counts(sequences))
    assert all(np.diff(log_likelihoods) > 0)


def test_e_step_peak_memory_is_about_one_float_per_token_and_state():
    rng, num_states = np.random.default_rng(4), 16
    hmm = HiddenMarkovModel.of_counts(
        rng.random((1 + num_states + 100, num_states), np.float32)
    )
    sequences = Ragged.of_rows(rng.integers(100, size=(500, 200)), np.int32)
    tracemalloc.start()
    try:
        hmm.expected_counts(sequences)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 1.6 * len(sequences.values) * num_states * hmm.emissions.itemsize


def test_sequence_batching_consumes_input_lazily(monkeypatch):
    monkeypatch.setattr(word_model, "_TOKENS_PER_EXPECTATION", 6)
    inputs = iter([Ragged.of_rows([sequence], np.int32) for sequence in SEQUENCES * 2])
    batches = (
        [row.tolist() for row in batch] for batch in word_model._batch_sequences(inputs)
    )
    assert next(batches) == SEQUENCES[:2] and length_hint(inputs) == 5
    assert list(batches) == [
        [*SEQUENCES[2:], SEQUENCES[0]],
        [SEQUENCES[1]],
        SEQUENCES[2:],
    ]


@pytest.mark.parametrize("single_wave_bytes, expected_waves", [(0, 4), (1000, 1)])
def test_each_block_maps_to_one_group_in_one_wave(
    spark, monkeypatch, single_wave_bytes, expected_waves
):
    monkeypatch.setattr(word_model, "_SINGLE_WAVE_BYTES", single_wave_bytes)
    blocks = [(partition << 32) + index for partition in range(9) for index in range(5)]
    chunks = [(block, bucket, 0, b"x") for block in blocks for bucket in (WHOLE, 3)]
    with Scratch(spark, "blocks") as scratch:
        stored = word_model._write_partitions(
            create_df(spark, CHUNK_SCHEMA, chunks), scratch
        )
        waves = word_model._split_into_waves(stored, 8)[0]
        groups = defaultdict(list)
        for wave_index, wave in enumerate(waves):
            for group_id, block in collect_rows(
                wave.words.union(wave.rows).select(wave.number, "block")
            ):
                groups[wave_index, group_id].append(block)
    assert len(waves) == expected_waves
    assert sorted(groups.values()) == [[block, block] for block in blocks]


def test_counts_and_base_scores_for_edge_case_documents_with_rare_words(odd_docs):
    model = WordModel.fit(
        odd_docs.where("doc_id < 8"), states=2, iterations=2, frequent_words=2
    )
    counts = Counter(
        t
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id and doc_id < 8
        for t in tokens(text)
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(token in counts for token in tokens(text)),
            total,
            sum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1))
                for t in tokens(text)
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    scores_df = model.score(odd_docs)
    assert_same_rows(scores_df.drop("score"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )


def test_text_probabilities_sum_to_one(spark):
    train_df = create_documents_df(spark, enumerate(["a b", "a", *[""] * 300]))
    model = WordModel.fit(train_df, states=2, iterations=2, frequent_words=2)
    texts = [
        " ".join(words)
        for n in range(6)
        for words in product(["a", "b", "new"], repeat=n)
    ]
    scores = collect_rows(
        model.score(create_documents_df(spark, enumerate(texts))).select("score")
    )
    assert sum(10**score for (score,) in scores) == pytest.approx(1, abs=1e-7)


def test_hidden_states_learn_from_rare_words(spark):
    train_df = create_documents_df(
        spark, enumerate(["a a a x a y", "b b b v b w"] * 2000)
    )
    model = WordModel.fit(train_df, states=4, iterations=5, frequent_words=2)
    scores_df = model.score(
        create_documents_df(
            spark, enumerate(["a a a x", "a a a v", "b b b v", "b b b x"])
        )
    )
    rows = scores_df.orderBy("doc_id").collect()
    for in_context, out_of_context in (rows[:2], rows[2:]):
        assert in_context.base_score == pytest.approx(out_of_context.base_score)
        assert in_context.score > out_of_context.score + 0.1


def create_random_texts_df(spark):
    """Create synthetic documents of Zipf-distributed words in four partitions."""
    word_ids = np.random.default_rng(3).zipf(1.3, (200, 60))
    texts = (" ".join(f"w{word_id}" for word_id in row) for row in word_ids)
    return create_documents_df(spark, enumerate(texts)).repartition(4, "doc_id")


def test_training_does_not_accumulate_shuffle_files(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in local_dirs.localDirsString()]

    def get_shuffle_ids():
        return {
            p.name.split("_")[1]
            for local_dir in local_dirs
            for p in local_dir.glob("*/shuffle_*.data")
        }

    def spy_keep(scratch, df, original_keep=Scratch.keep):
        shuffle_counts.append(len(get_shuffle_ids() - initial_ids))
        return original_keep(scratch, df)

    def spy_location(scratch, original_location=Scratch.location):
        shuffle_counts.append(len(get_shuffle_ids() - initial_ids))
        return original_location(scratch)

    initial_ids = get_shuffle_ids()
    shuffle_counts = []
    monkeypatch.setattr(Scratch, "keep", spy_keep)
    monkeypatch.setattr(Scratch, "location", spy_location)
    WordModel.fit(create_random_texts_df(spark), states=2, iterations=4)
    # Each wave has two shuffles, which are cleaned up asynchronously. Sizing the input adds two.
    assert max(shuffle_counts) <= 6


def test_each_iteration_adds_two_shuffles_per_wave(spark, monkeypatch):
    def count_shuffles(iterations):
        start_id = spark._jsc.sc().newShuffleId()
        WordModel.fit(docs_df, states=2, iterations=iterations)
        return spark._jsc.sc().newShuffleId() - start_id

    docs_df = create_random_texts_df(spark)
    monkeypatch.setattr(word_model, "_SINGLE_WAVE_BYTES", 0)
    assert count_shuffles(2) - count_shuffles(1) == 2 * word_model._WAVES


@pytest.mark.parametrize("bucketing", ["true", "false"])
def test_stored_and_shuffled_chunks_are_cogrouped_in_order_and_evenly_partitioned(
    spark, configure, tmp_path, bucketing
):
    def list_blocks(chunks):
        blocks = [chunk.block for chunk in chunks]
        partition_id = TaskContext.get().partitionId()
        return [pa.record_batch({"task": [partition_id], "blocks": [str(blocks)]})]

    def create_chunks_df(*blocks):
        payload = pa.table({"word": [0]})
        batches = serialize_chunks(
            TableChunk(block, bucket, 0, payload)
            for block in blocks
            for bucket in range(10)
        )
        return spark.createDataFrame(pa.Table.from_batches(batches))

    configure("spark.sql.sources.bucketing.enabled", bucketing)
    tasks = Tasks.of(spark, 5)
    initial_tables = spark.catalog.listTables()
    even_df = create_chunks_df(2, 0)
    group_key = col("bucket")
    odd_chunks = tasks.stored(
        create_chunks_df(3, 1), group_key, str(tmp_path / "odd [blocks]*")
    )
    for even_chunks in (
        tasks.sent(even_df, group_key),
        tasks.stored(even_df, group_key, str(tmp_path / "even")),
    ):
        cogrouped_df = tasks.by_group(
            [odd_chunks, even_chunks], list_blocks, "task long, blocks string"
        )
        assert_same_rows(
            cogrouped_df, [(bucket % 5, "[0, 1, 2, 3]") for bucket in range(10)]
        )
    assert spark.catalog.listTables() == initial_tables


def test_group_chunks_are_streamed_to_task_in_small_batches(spark):
    def measure_peak_memory(chunks):
        tracemalloc.start()
        try:
            count = sum(1 for _ in chunks)
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        return [pa.record_batch({"count": [count], "peak": [peak]})]

    payload = pa.table({"word": np.arange(10_000)})
    table = pa.Table.from_batches(
        serialize_chunks(TableChunk(block, 0, 0, payload) for block in range(100))
    )
    with word_model._low_memory_settings(spark):
        tasks = Tasks.of(spark, 1)
        shuffled_chunks = tasks.sent(spark.createDataFrame(table), col("bucket"))
        count, peak = tasks.by_group(
            [shuffled_chunks], measure_peak_memory, "count long, peak long"
        ).first()
    # Tracing starts after the first chunk, so a group loaded all at once would show no allocations.
    assert count == 100 and table.nbytes / 100 < peak < table.nbytes / 2


def test_scores_are_independent_of_waves_and_partitioning(spark, monkeypatch):
    docs_df = create_random_texts_df(spark)

    def fit_and_score():
        model = WordModel.fit(
            docs_df.where("doc_id % 7 > 0"), 3, iterations=2, frequent_words=20
        )
        return np.array(sorted(collect_rows(model.score(docs_df))))

    single_wave_scores = fit_and_score()
    monkeypatch.setattr(word_model, "_SINGLE_WAVE_BYTES", 0)
    docs_df = docs_df.repartition(6, "doc_id")
    assert fit_and_score() == pytest.approx(single_wave_scores, rel=1e-6)


def test_splitting_bucket_lookups_does_not_change_scores(spark, monkeypatch):
    docs_df = create_random_texts_df(spark)
    model = WordModel.fit(
        docs_df.where("doc_id % 7 > 0"), 3, iterations=1, frequent_words=20
    )
    single_lookup_scores = collect_rows(model.score(docs_df))
    monkeypatch.setattr(word_model, "_BYTES_PER_LOOKUP", 1500)
    assert_same_rows(model.score(docs_df), single_lookup_scores)


def test_empty_table(no_docs, odd_docs):
    empty_model = WordModel.fit(no_docs, iterations=1)
    scores_df = empty_model.score(odd_docs).select(
        "n_known", "train_tokens", "base_score", "score"
    )
    assert_same_rows(scores_df, [(0, 0, 0.0, 0.0)] * len(EDGE_CASE_ROWS))
    assert empty_model.score(no_docs).isEmpty()
