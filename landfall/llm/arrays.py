"""Flat NumPy representations of text and list batches, for vectorized processing in tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text a task processes at once. Working memory is a small multiple of this.
MAX_BATCH_BYTES = 4 << 20

# Maximum bytes of distinct text chunks whose ids a task caches: a few hundred thousand words.
MAX_CACHE_BYTES = 4 << 20


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Iterable[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Iterable[Iterable], dtype: np.dtype) -> "Ragged":
        arrays = [np.asarray(row, dtype) for row in rows]
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *arrays]), [*map(len, arrays)]
        )

    @classmethod
    def of_bytes(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """Read a string or binary column as rows of `dtype` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each non-empty row."""
        return self.offsets[:-1][self.lengths > 0]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        indices = ragged_arange(self.offsets[row_indices], self.lengths[row_indices])
        return indices.holding(self.values[indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving every row."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        totals = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        totals[self.lengths > 0] = np.add.reduceat(self.values, self.firsts)
        return totals

    def prepended(self, value) -> "Ragged":
        """Prepend a value to each row. Accepts a scalar or one value per row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[:-1], value), self.lengths + 1
        )

    def appended(self, value) -> "Ragged":
        """Append a value to each row. Accepts a scalar or one value per row."""
        return Ragged.of_lengths(
            np.insert(self.values, self.offsets[1:], value), self.lengths + 1
        )

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate this array's rows with the rows of `other`."""
        lengths = np.append(self.lengths, other.lengths)
        return Ragged.of_lengths(np.append(self.values, other.values), lengths)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def ragged_arange(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Return one row of consecutive integers for each start and length."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(len(values))
    return Ragged(values, offsets)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most `limit`. An oversized item gets its own slice."""
    cumulative = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `limit` bytes in `column`, or a single row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, limit):
            yield batch[row_slice]
        # Workers outlive their tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Arrow and glibc retain it until explicitly released."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into words, returning each text's word ids and the vocabulary they index.

    Words are separated by the characters U+0009 to U+000D and U+0020. Null texts have no words.
    """
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    rows = Ragged.of_lengths(non_empty, word_lists.value_lengths().to_numpy()).where(
        non_empty
    )
    return rows.holding(encoded.indices.to_numpy()), encoded.dictionary


class ChunkEncoder:
    """Encodes texts chunk by chunk, using an `encode` function that is context-independent.

    Each distinct chunk is encoded once per batch. The earliest chunks seen, which include the
    frequent ones, are cached for later batches, up to `limit` bytes.
    """

    def __init__(
        self, encode: Callable[[Ragged], Ragged], limit: int = MAX_CACHE_BYTES
    ):
        self._encode, self._limit = encode, limit
        self._chunks = Ragged.of_rows([], np.uint8)
        self._ids = Ragged.of_rows([], np.uint32)

    def encode(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Split before the bytes marked in `split_mask`, encode the chunks, and rejoin their ids."""
        split_mask = split_mask.copy()
        split_mask[texts.firsts] = True
        starts = np.flatnonzero(split_mask)
        chunks = (
            Ragged(texts.values, np.append(starts, len(split_mask)))
            .to_binary()
            .dictionary_encode()
        )
        encoded = self._ids_of(chunks.dictionary).take(chunks.indices.to_numpy())
        return Ragged(
            encoded.values, encoded.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> Ragged:
        # Build the hash table from the batch's chunks, which are far fewer than the cached ones.
        matches = (
            pc.index_in(self._chunks.to_binary(), distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.full(len(distinct_chunks), -1)
        hits = np.flatnonzero(matches >= 0)
        indices[matches[hits]] = hits
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = Ragged.of_bytes(distinct_chunks).take(misses)
        ids = self._ids.followed_by(self._encode(new_chunks))
        if len(self._chunks.values) + len(new_chunks.values) <= self._limit:
            self._chunks, self._ids = self._chunks.followed_by(new_chunks), ids
        return ids.take(indices)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
