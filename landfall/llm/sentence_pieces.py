"""SentencePiece encoding and decoding, with token offsets into the original text.

Normalisation records the source offset of each byte. The distinct words of the normalised batch
are segmented, and token boundaries are mapped back through that alignment. No shuffle is
required.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from landfall.llm.arrays import ChunkEncoder, Ragged, iter_bounded_batches
from landfall.llm.piece_model import BYTE, PieceModel

_ENCODED_SCHEMA = "n_tokens long, ids binary, boundaries binary"
_WORDS_PER_CALL = 32


def encode_documents(
    docs_df: DataFrame, model_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each (doc_id, text) row into (doc_id, n_tokens, ids, boundaries).

    `ids` matches SentencePiece's output, wrapped in BOS and EOS. Token i spans bytes
    `boundaries[i]` to `boundaries[i + 1]` of the UTF-8 text. Both columns are packed as
    little-endian uint32. BOS and EOS have empty spans, as do all but the last of the tokens that
    share one character. A null or empty text yields only BOS and EOS. `doc_id` may be null or
    duplicated, other columns are ignored, and empty input produces empty output.

    `round_trip` adds the decoded text as a `decoded` column, without a second Python worker.
    """
    docs_df = docs_df.select("doc_id", "text")
    model = PieceModel.parse(Path(model_file).read_bytes())
    schema = StructType(
        [docs_df.schema["doc_id"], *StructType.fromDDL(_ENCODED_SCHEMA)]
    )
    if round_trip:
        schema.add("decoded", "string")
    return docs_df.mapInArrow(partial(_encode, model, round_trip), schema)


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode packed `ids` from `encode_documents` to text. Null decodes to an empty string."""
    model_proto = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        yield from (
            _decode(processor, Ragged.of_bytes(column, "<u4")) for column in columns
        )

    return decode(ids)


class PieceEncoder:
    def __init__(self, model: PieceModel):
        self._normalizer = model.normalizer
        self._segmenter = SentencePieceProcessor(model_proto=model.segmenter)
        self._piece_bytes = np.where(model.types == BYTE, 1, [*map(len, model.pieces)])
        self._words = ChunkEncoder(
            partial(_segment_words, self._segmenter, self._piece_bytes)
        )

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's token ids and their byte boundaries in the original text."""
        aligned, source_ends = self._normalizer.normalize(Ragged.of_bytes(texts))
        text_bytes = aligned.texts.values
        is_space = text_bytes == ord(" ")
        ids = self._words.encode(aligned.texts, is_space & ~np.roll(is_space, 1))

        sizes = self._piece_bytes[ids.values]
        starts = np.cumsum(sizes) - sizes
        mid_char_idx = np.flatnonzero(_is_continuation_byte(text_bytes[starts]))
        while len(mid_char_idx):
            starts[mid_char_idx] -= 1
            mid_char_idx = mid_char_idx[
                _is_continuation_byte(text_bytes[starts[mid_char_idx]])
            ]
        boundaries = ids.holding(aligned.sources[starts]).appended(source_ends)
        return (
            ids.prepended(self._segmenter.bos_id()).appended(self._segmenter.eos_id()),
            boundaries.prepended(boundaries.values[boundaries.firsts]).appended(
                source_ends
            ),
        )


def _segment_words(
    segmenter: SentencePieceProcessor, piece_bytes: np.ndarray, words: Ragged
) -> Ragged:
    """Segment words in batches. This is safe because no token spans a word and the next space."""
    starts = words.offsets[:-1]
    joins_previous = (words.values[starts] == ord(" ")) & (
        words.values[starts - 1] != ord(" ")
    )
    joins_previous[::_WORDS_PER_CALL] = False
    joined = Ragged(words.values, np.append(starts[~joins_previous], len(words.values)))
    ids = Ragged.of_rows(map(segmenter.encode, joined.to_binary().to_pylist()), "<u4")
    ends = np.cumsum(piece_bytes[ids.values])
    return Ragged(ids.values, np.searchsorted(ends, words.offsets, "right"))


def _encode(
    model: PieceModel, round_trip: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = PieceEncoder(model)
    processor = SentencePieceProcessor(model_proto=model.content)
    for batch in iter_bounded_batches(batches):
        ids, boundaries = encoder.encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
            "boundaries": boundaries.holding(
                boundaries.values.astype("<u4")
            ).to_binary(),
        }
        if round_trip:
            columns["decoded"] = _decode(processor, ids)
        yield pa.record_batch(columns)


def _decode(processor: SentencePieceProcessor, ids: Ragged) -> pa.Array:
    return pa.array((processor.decode(row.tolist()) for row in ids), pa.string())


def _is_continuation_byte(text_bytes: np.ndarray) -> np.ndarray:
    return (text_bytes & 0xC0) == 0x80
