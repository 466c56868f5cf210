"""Tokenization from a `tokenizers` file, with caching to avoid re-encoding repeated words."""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from landfall.llm.arrays import ChunkEncoder, Ragged

_SPACE = ord(" ")

# Lead bytes of the multi-byte UTF-8 whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# A space followed by Latin or Cyrillic letters, which the pre-tokenizer regex never splits.
_PLAIN_WORD_PATTERN = "^ [A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# Matches, in a byte-level vocabulary, a space after anything but a space or a no-break space.
_INNER_SPACE_PATTERN = re.compile("[^Ġ](?<!Âł)Ġ")

_CHUNKS_PER_CALL = 64


def load_encoder(tokenizer_json: str) -> Callable[[pa.Array], Ragged]:
    """Return a function computing `Tokenizer.encode(text, add_special_tokens=False).ids` per text.

    `tokenizer_json` is the content of the tokenizer file. Null texts are treated as empty.
    """
    if supports_wordwise_encoding(json.loads(tokenizer_json)):
        word_encoder = _WordwiseEncoder(tokenizer_json)
        chunk_encoder = ChunkEncoder(word_encoder.encode)
        return lambda texts: chunk_encoder.encode(*word_encoder.cut(texts))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda texts: _encode_each(tokenizer, texts.fill_null(""))


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    # Encode one text per call so that the library uses only the task's single core.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    )
    return Ragged.of_rows(encodings, np.uint32)


class _WordwiseEncoder:
    """Encodes texts in chunks, splitting only where the byte-level pre-tokenizer always splits.

    Splits fall before a word's leading space, and between an ASCII letter and punctuation.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._splitting = Tokenizer.from_str(tokenizer_json)
        self._unsplit = Tokenizer(self._splitting.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

        vocabulary = self._splitting.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token.encode()) if token in added_tokens else len(token)
            for token in vocabulary
        ]
        self._opens_word = np.arange(256) > _SPACE
        self._opens_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in added_tokens),
            ]
        ] = False
        self._letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        punctuation_bytes = set(b".,;:!?") - set("".join(added_tokens).encode())
        self._punctuation = np.isin(np.arange(256), list(punctuation_bytes))

    def cut(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        texts = Ragged.of_bytes(texts)
        text_bytes = texts.values
        split_mask = np.zeros(len(text_bytes), bool)
        split_mask[:-1] = (text_bytes[:-1] == _SPACE) & self._opens_word[text_bytes[1:]]
        split_mask[texts.offsets[1:][texts.lengths > 0] - 1] = False
        before_punctuation = np.flatnonzero(self._punctuation[text_bytes[1:]])
        split_mask[
            before_punctuation[self._letter[text_bytes[before_punctuation]]] + 1
        ] = True
        return texts, split_mask

    def encode(self, chunks: Ragged) -> Ragged:
        strings = chunks.to_binary().cast(pa.string())
        is_word = pc.match_substring_regex(strings, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_ids = self._encode_joined(
            self._unsplit, chunks.take(np.flatnonzero(is_word))
        )
        other_ids = self._encode_joined(
            self._splitting, chunks.take(np.flatnonzero(~is_word))
        )
        ids = word_ids.followed_by(other_ids)
        return ids.take(
            np.where(is_word, np.cumsum(is_word), len(word_ids) + np.cumsum(~is_word))
            - 1
        )

    def _encode_joined(self, tokenizer: Tokenizer, chunks: Ragged) -> Ragged:
        """Encode many chunks per call. Appending a chunk that starts a word changes no ids."""
        starts = chunks.offsets[:-1]
        second_bytes = np.take(chunks.values, starts + 1, mode="clip")
        joins_previous = (chunks.values[starts] == _SPACE) & self._opens_word[
            second_bytes
        ]
        joins_previous &= chunks.lengths > 1
        joins_previous[::_CHUNKS_PER_CALL] = False
        joined = Ragged(
            chunks.values, np.append(starts[~joins_previous], len(chunks.values))
        )
        ids = _encode_each(tokenizer, joined.to_binary().cast(pa.string())).values
        token_ends = np.cumsum(self._token_bytes[ids])
        return Ragged(ids, np.searchsorted(token_ends, chunks.offsets, "right"))


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE that encodes words independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    added_tokens = config["added_tokens"]
    return (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(map(model.get, unsupported_options))
        and not any(map(_INNER_SPACE_PATTERN.search, model["vocab"]))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(re.search(r"^\w|\s", token["content"]) for token in added_tokens)
    )
