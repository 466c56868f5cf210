import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from landfall.llm.piece_model import PieceModel
from landfall.llm.queries import PIECE_MODEL_FILE, get_vocabulary_path
from landfall.llm.sentence_pieces import PieceEncoder, decode_ids, encode_documents
from tests.llm.documents import EDGE_CASE_ROWS
from tests.support import assert_same_rows


def merge_proto_message(model: bytes, field_number: int, message: bytes) -> bytes:
    """Append a protobuf message to the serialized model, overriding the settings it defines."""
    size = len(message)
    varint = bytes([size & 0x7F | 0x80, size >> 7 & 0x7F | 0x80, size >> 14])
    return model + bytes([field_number << 3 | 2]) + varint + message


@pytest.fixture(scope="module")
def model():
    return Path(get_vocabulary_path(PIECE_MODEL_FILE)).read_bytes()


@pytest.mark.parametrize(
    "rules",
    [
        None,
        {
            "rule_name": "nmt_nfkc",
            "add_dummy_prefix": True,
            "remove_extra_whitespaces": True,
        },
        {
            "rule_name": "nmt_nfkc",
            "add_dummy_prefix": True,
            "remove_extra_whitespaces": False,
        },
        {
            "rule_name": "nfkc_cf",
            "add_dummy_prefix": False,
            "remove_extra_whitespaces": False,
        },
    ],
)
def test_ids_and_byte_offsets_match_sentencepiece(model, rules):
    if rules:
        normalizer = SentencePieceNormalizer(escape_whitespaces=True, **rules)
        model = merge_proto_message(model, 3, normalizer.serialized_normalizer_spec())
    rng = random.Random(5)
    characters = " \n\tAe1é中😀ﬁ㍿①ｶﾞ¨▁\u0301\u00a0\u200b\x01\U0010ffff"
    fragments = [*characters, "  ", " the", "<s>", " " * 19]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(5000)]
    reference = SentencePieceProcessor(model_proto=model)
    encoder = PieceEncoder(PieceModel.parse(model))
    for batch in (texts, [""], [" "]):
        for text, ids, boundaries in zip(
            batch, *encoder.encode(pa.array(batch)), strict=True
        ):
            expected = reference.encode_as_offset_mapping(text.encode())
            assert ids.tolist() == [1, *expected["ids"], 2], repr(text)
            assert (
                list(pairwise(boundaries.tolist()))[1:-1] == expected["offsets"]
            ), repr(text)


def test_edge_case_documents_round_trip(model, odd_docs):
    reference = SentencePieceProcessor(model_proto=model)
    path = get_vocabulary_path(PIECE_MODEL_FILE)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        expected.append(
            (doc_id, len(ids), np.array(ids, "<u4").tobytes(), reference.decode(ids))
        )
    encoded_df = encode_documents(odd_docs, path, round_trip=True)
    assert_same_rows(encoded_df.drop("boundaries"), expected)
    assert_same_rows(
        encoded_df.select("doc_id", "n_tokens", "ids", decode_ids("ids", path)),
        expected,
    )


def test_rejects_unsupported_model_type(model):
    unigram_type = bytes([3 << 3, 1])
    with pytest.raises(ValueError, match="another model type"):
        PieceModel.parse(merge_proto_message(model, 2, unigram_type))


def test_empty_table(no_docs):
    assert encode_documents(no_docs, get_vocabulary_path(PIECE_MODEL_FILE)).isEmpty()
