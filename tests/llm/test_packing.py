import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from landfall.llm.byte_bpe import load_encoder, supports_wordwise_encoding
from landfall.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_pieces,
    pack_documents,
)
from landfall.llm.queries import BYTE_BPE_FILE, get_vocabulary_path
from tests.llm.documents import EDGE_CASE_ROWS
from tests.support import assert_same_rows, create_df, collect_rows


def assert_contiguous_packing(packed_df, capacity):
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(3)
    fragments = [
        *" \n\t.,!'s1é中😀<  　\x85\x1f\x00",
        "  ",
        " the",
        " ñandú",
        "'ll",
        " да",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=rng.randrange(12)))
        for _ in range(8000)
    ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer_json = Path(get_vocabulary_path(name)).read_text()
    assert supports_wordwise_encoding(json.loads(tokenizer_json)) == (
        name == BYTE_BPE_FILE
    )
    encode = load_encoder(tokenizer_json)
    for batch in (texts, [""], [" "], [" word"]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encode(pa.array(batch))] == expected


def test_best_fit_selects_tightest_sequence_and_closes_fullest():
    sequences = OpenSequences(capacity=10, limit=2)
    assert [sequences.place(length) for length in (6, 7, 2)] == [(0, 0), (1, 0), (1, 7)]
    assert sequences.place(10) == (2, 0) and len(sequences) == 2
    assert sequences.place(5) == (3, 0) and len(sequences) == 2
    # Sequence 1 would be an exact fit, but it was closed because it was the fullest.
    assert sequences.place(1) == (0, 6)
    with pytest.raises(ValueError, match="11 tokens"):
        sequences.place(11)


def test_edge_case_documents_are_split_and_packed_without_token_loss(odd_docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = list(range(len(ids), 0, -13))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece, start, end - start, token_bytes))
    packed_df = pack_documents(
        odd_docs, get_vocabulary_path(BYTE_BPE_FILE), capacity=13, end_id=2
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert_contiguous_packing(packed_df, 13)

    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in collect_rows(assemble_sequences(packed_df))
    }
    for ids, sequence_id, offset in collect_rows(
        packed_df.select("ids", "sequence_id", "offset")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_multi_shard_packing_is_efficient_and_independent_of_partitioning(spark):
    lengths = np.random.default_rng(4).integers(1, 1025, 40_000).tolist()
    rows = [(doc_id, 0, length, -1) for doc_id, length in enumerate(lengths)]
    pieces_df = create_df(
        spark, "doc_id long, piece int, length long, offset long", rows
    )
    packed_df = pack_pieces(pieces_df, 1024, len(rows))
    assert assert_contiguous_packing(packed_df, 1024) <= 1.01 * sum(lengths) / 1024
    assert sorted(collect_rows(packed_df)) == sorted(
        collect_rows(pack_pieces(pieces_df.repartition(7), 1024, len(rows)))
    )


def test_empty_table(no_docs):
    assert pack_documents(
        no_docs, get_vocabulary_path(BYTE_BPE_FILE), 1024, 2
    ).isEmpty()
