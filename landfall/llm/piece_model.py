"""Parse SentencePiece model files and apply their normalisation while tracking source offsets."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from landfall.llm.arrays import Ragged, ragged_arange

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")

# Protobuf field numbers for the model, its trainer spec and its normaliser spec.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Protobuf enum values: three piece types and the byte-pair encoding (BPE) model type.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class Aligned:
    """Texts as bytes, with each byte mapped to its source offset in the original text."""

    texts: Ragged
    sources: np.ndarray

    def where(self, wanted: np.ndarray) -> "Aligned":
        return Aligned(self.texts.where(wanted), self.sources[wanted])

    def replaced(
        self, starts: np.ndarray, lengths: np.ndarray, replacements: Ragged
    ) -> "Aligned":
        """Replace each byte range with a row of `replacements`, aligned to the start of the range."""
        if not len(starts):
            return self
        repeats = np.ones(len(self.sources), np.int32)
        repeats[ragged_arange(starts, lengths).values] = 0
        repeats[starts] = replacements.lengths
        shifts = np.concatenate([[0], np.cumsum(replacements.lengths - lengths)])
        content = np.repeat(self.texts.values, repeats)
        content[ragged_arange(starts + shifts[:-1], replacements.lengths).values] = (
            replacements.values
        )
        offsets = (
            self.texts.offsets + shifts[np.searchsorted(starts, self.texts.offsets)]
        )
        return Aligned(Ragged(content, offsets), np.repeat(self.sources, repeats))


class CharacterMap:
    """A precompiled character map: a byte-level double-array trie followed by its replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_key = (units & 0x100) != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )
        self._value = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)

    def longest_matches(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and value of the longest key starting at each byte, or 0 if none."""
        content = texts.values
        lengths, values = np.zeros((2, len(content)), np.int32)
        if not len(self._label):
            return lengths, values
        root = self._children[0]
        can_start_key = self._label[root ^ np.arange(256)] == np.arange(256)
        starts = np.flatnonzero(can_start_key[content])
        remaining = (
            texts.offsets[np.searchsorted(texts.offsets, starts, "right")] - starts
        )
        nodes, depth = np.full(len(starts), root), 0
        while len(starts):
            byte = content[starts + depth]
            depth += 1
            has_child = self._label[nodes ^ byte] == byte
            starts = starts[has_child]
            remaining = remaining[has_child]
            units = (nodes ^ byte)[has_child]
            nodes = self._children[units]
            is_match = self._ends_key[units]
            lengths[starts[is_match]], values[starts[is_match]] = (
                depth,
                self._value[nodes[is_match]],
            )
            has_more = remaining > depth
            starts = starts[has_more]
            remaining = remaining[has_more]
            nodes = nodes[has_more]
        return lengths, values

    def replacements(self, values: np.ndarray) -> Ragged:
        terminators = np.flatnonzero(self._replacements == 0)
        positions = ragged_arange(
            values, terminators[np.searchsorted(terminators, values)] - values
        )
        return positions.holding(self._replacements[positions.values])


@dataclass(frozen=True)
class Normalizer:
    characters: CharacterMap
    adds_prefix: bool
    squeezes_spaces: bool

    def normalize(self, texts: Ragged) -> tuple[Aligned, np.ndarray]:
        """Return the normalised texts and the end offset of each in its source text.

        Spaces are left unescaped, and any SPACE_MARK is converted to a plain space.
        """
        aligned = Aligned(texts, ragged_arange(0, texts.lengths).values.astype("i4"))
        ends = texts.lengths
        starts, lengths, replacements = self._matches(texts)
        content_starts = np.zeros(len(texts), np.int32)
        if self.squeezes_spaces:
            content_starts = _skip_leading_spaces(
                aligned, starts, lengths, replacements
            )
        aligned = aligned.replaced(starts, lengths, replacements)
        if self.squeezes_spaces:
            aligned = _collapse_spaces(aligned)
        if self.adds_prefix:
            aligned = _add_space_prefix(
                aligned, content_starts, wanted=content_starts < ends
            )
        aligned = _replace_marks_with_spaces(aligned)
        return (
            _strip_trailing_spaces(aligned, ends)
            if self.squeezes_spaces
            else (aligned, ends)
        )

    def _matches(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return (starts, lengths, replacements) for the non-overlapping leftmost-longest matches."""
        lengths, values = self.characters.longest_matches(texts)
        match_starts = np.flatnonzero(lengths)
        selected_starts, last_end = [], 0
        for start, length in zip(match_starts.tolist(), lengths[match_starts].tolist()):
            if start >= last_end:
                selected_starts.append(start)
                last_end = start + length
        starts = np.array(selected_starts, np.int64)
        return starts, lengths[starts], self.characters.replacements(values[starts])


@dataclass(frozen=True)
class PieceModel:
    """A model file's raw `content` and its parsed pieces, with SPACE_MARK replaced by a space."""

    content: bytes
    pieces: list[bytes]
    types: np.ndarray
    normalizer: Normalizer

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no cross-word pieces; reject any other model."""
        model = _fields(content)
        entries = [_parse_last_field_values(entry) for entry in model[_PIECES]]
        pieces = [entry[_PIECE_TEXT].replace(SPACE_MARK, b" ") for entry in entries]
        types = np.array([entry.get(_PIECE_TYPE, NORMAL) for entry in entries])
        trainer_spec, normalizer_spec, denormalizer_spec = (
            _parse_last_field_values(b"".join(model.get(field, ())))
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        unsupported = {
            "another model type than BPE": trainer_spec.get(_MODEL_TYPE)
            != _BPE_MODEL_TYPE,
            "no byte fallback": BYTE not in types or b" " not in pieces,
            "pieces that span words": any(
                b" " in piece.lstrip(b" ") for piece in pieces
            ),
            "spaces as suffixes": trainer_spec.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer_spec.get(_ESCAPE_SPACES, True),
            "rules for denormalising": denormalizer_spec.get(_CHARACTER_MAP),
            "symbols exempt from its rules": USER_DEFINED in types
            and normalizer_spec.get(_CHARACTER_MAP),
        }
        if violations := [
            feature for feature, present in unsupported.items() if present
        ]:
            raise ValueError(
                f"Cannot use a SentencePiece model with {' and '.join(violations)}"
            )
        normalizer = Normalizer(
            CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b"")),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )
        return cls(content, pieces, types, normalizer)

    @property
    def segmenter(self) -> bytes:
        """The serialised model with normalisation disabled, for already normalised texts.

        Appending a message to a serialised protobuf overrides the fields that the message sets.
        """
        tags = _CHARACTER_MAP << 3 | 2, _DUMMY_PREFIX << 3, _SQUEEZE_SPACES << 3
        overrides = b"".join(bytes([tag, 0]) for tag in tags)
        return self.content + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides


def _skip_leading_spaces(
    original: Aligned, starts: np.ndarray, lengths: np.ndarray, replacements: Ragged
) -> np.ndarray:
    """Return the offset of each text's first character that does not normalise to a single space."""
    is_space = original.texts.values == _SPACE
    maps_to_space = pc.equal(replacements.to_binary(), b" ").to_numpy(
        zero_copy_only=False
    )
    is_space[ragged_arange(starts, lengths).values] = np.repeat(maps_to_space, lengths)
    non_space_offsets = original.texts.holding(original.sources).where(~is_space)
    non_space_offsets = non_space_offsets.appended(original.texts.lengths)
    return non_space_offsets.values[non_space_offsets.firsts]


def _add_space_prefix(
    aligned: Aligned, source_offsets: np.ndarray, wanted: np.ndarray
) -> Aligned:
    texts = aligned.texts
    positions = aligned.texts.offsets[:-1][wanted]
    return Aligned(
        Ragged.of_lengths(
            np.insert(texts.values, positions, _SPACE), texts.lengths + wanted
        ),
        np.insert(aligned.sources, positions, source_offsets[wanted]),
    )


def _replace_marks_with_spaces(aligned: Aligned) -> Aligned:
    content = aligned.texts.values
    starts = np.flatnonzero(content == SPACE_MARK[0])
    starts = starts[
        (content[starts + 1] == SPACE_MARK[1]) & (content[starts + 2] == SPACE_MARK[2])
    ]
    spaces = Ragged(np.full(len(starts), _SPACE), np.arange(len(starts) + 1))
    return aligned.replaced(starts, np.full(len(starts), len(SPACE_MARK)), spaces)


def _collapse_spaces(aligned: Aligned) -> Aligned:
    is_space = aligned.texts.values == _SPACE
    follows_space = np.roll(is_space, 1)
    follows_space[aligned.texts.firsts] = True
    return aligned.where(~(is_space & follows_space))


def _strip_trailing_spaces(
    aligned: Aligned, ends: np.ndarray
) -> tuple[Aligned, np.ndarray]:
    texts = aligned.texts
    stripped_lengths = np.array(
        [len(text.tobytes().rstrip(b" ")) for text in texts], np.int64
    )
    stripped_rows = np.flatnonzero(stripped_lengths < texts.lengths)
    ends = ends.copy()
    ends[stripped_rows] = aligned.sources[
        texts.offsets[stripped_rows] + stripped_lengths[stripped_rows]
    ]
    return (
        aligned.where(
            ragged_arange(0, texts.lengths).values < stripped_lengths[texts.owners()]
        ),
        ends,
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of values by field number: ints for varints, else bytes."""
    fields, pos = {}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields.setdefault(tag >> 3, []).append(value)
    return fields


def _parse_last_field_values(message: bytes) -> dict:
    return {
        field_number: values[-1] for field_number, values in _fields(message).items()
    }


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
