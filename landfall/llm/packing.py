"""Pack tokenised documents into training sequences using bounded-space online best-fit.

Documents are hash-partitioned into shards. Each shard streams its pieces through a fixed number of
open sequences, and a piece is never moved once placed (Csirik and Johnson, "Bounded space
on-line bin packing: best is better than first", 2001). The stream order depends only on the
pieces themselves, so placement is deterministic across task retries.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from landfall.llm.arrays import (
    Ragged,
    iter_bounded_batches,
    ragged_arange,
    release_memory,
)
from landfall.llm.byte_bpe import load_encoder

MAX_OPEN_SEQUENCES = 1024

# Pieces are streamed in runs of roughly this many documents, each sorted by descending length.
# This leaves a fifth as much unused space as a random order.
DOCUMENTS_PER_RUN = 1024
RUNS_PER_SHARD = 16

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


class OpenSequences:
    """Tracks up to `limit` sequences that still have free space.

    Bit f of `_occupied` is set while some open sequence has exactly f tokens free. The best fit for
    a piece is the lowest set bit at or above its length; the fullest sequence is the lowest set bit.
    """

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._by_free_space: list[list[int]] = [[] for _ in range(capacity)]
        self._occupied = self._open = self._begun = 0

    def __len__(self) -> int:
        return self._open

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence and return (sequence index, offset)."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece has {length} tokens; a sequence holds {self._capacity}"
            )
        if fit_mask := self._occupied >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            sequence_idx = self._take(free_space)
        else:
            free_space = self._capacity
            sequence_idx = self._begun
            self._begun += 1
        if free_space > length:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._occupied))
            self._by_free_space[free_space - length].append(sequence_idx)
            self._occupied |= 1 << (free_space - length)
            self._open += 1
        return sequence_idx, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        sequences = self._by_free_space[free_space]
        if len(sequences) == 1:
            self._occupied ^= 1 << free_space
        self._open -= 1
        return sequences.pop()


def pack_documents(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise, split and pack documents into (doc_id, piece, start, length, ids, sequence_id, offset)."""
    return pack_pieces(
        tokenize_and_split_documents(docs_df, tokenizer_file, capacity, end_id),
        capacity,
        docs_df.count(),
    )


def tokenize_and_split_documents(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise (doc_id, text) rows and split them into (doc_id, piece, start, length, ids) rows.

    `end_id` is appended to every document, so a null or empty text yields one token. Only documents
    over `capacity` tokens are split: the first piece holds the remainder and the rest are full.
    `ids` is encoded as little-endian uint32. Each row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    docs_df = docs_df.select("doc_id", "text")
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType([docs_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return docs_df.mapInArrow(
        partial(_tokenize_and_split_batches, tokenizer_definition, capacity, end_id),
        schema,
    )


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int,
    num_documents: int,
    max_open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` on rows that have doc_id, piece and length.

    `num_documents` determines the shard count and may be an estimate. Extra columns are passed
    through and act as tie-breakers; pieces that are equal in all columns are interchangeable.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    num_runs = max(1, num_documents // DOCUMENTS_PER_RUN)
    num_shards = -(-num_runs // RUNS_PER_SHARD)
    sharded_df = (
        pieces_df.select(
            pmod(xxhash64("*"), lit(num_runs)).alias("run"), struct("*").alias("item")
        )
        .withColumn("shard", col("run") % num_shards)
        .repartitionById(num_shards, col("shard").cast("int"))
        .sortWithinPartitions("shard", "run", desc("item.length"), "item")
        .select("shard", "item")
    )
    schema = (
        StructType([sharded_df.schema["item"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sharded_df.mapInArrow(
        partial(_pack_batches, capacity, max_open_sequences, num_shards), schema
    )
    return packed_df.select("item.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate pieces into (sequence_id, ids, lengths) rows, keeping piece lengths for masking."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths"))
    )


def _tokenize_and_split_batches(
    tokenizer_definition: str,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = load_encoder(tokenizer_definition)
    # Loading a vocabulary uses more memory than holding it, so release the excess.
    release_memory()
    for batch in iter_bounded_batches(batches):
        ids = encode(batch["text"]).appended(end_id)
        piece_indices = ragged_arange(0, -(-ids.lengths // capacity))
        doc_indices = piece_indices.owners()
        ends = ((ids.lengths - 1) % capacity + 1)[
            doc_indices
        ] + capacity * piece_indices.values
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.values.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged.of_lengths(ids.values.astype("<u4"), lengths).to_binary(),
            }
        )
    del encode
    release_memory()


def _pack_batches(
    capacity: int, limit: int, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_shard, open_sequences = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        lengths = batch["item"].field("length").to_pylist()
        for shard, length in zip(batch["shard"].to_pylist(), lengths):
            if shard != current_shard:
                current_shard = shard
                open_sequences = OpenSequences(capacity, limit)
            sequence_idx, offset = open_sequences.place(length)
            sequence_ids.append(sequence_idx * num_shards + shard)
            offsets.append(offset)
        yield pa.record_batch(
            {"item": batch["item"], "sequence_id": sequence_ids, "offset": offsets}
        )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
