import numpy as np
import pyarrow as pa
import pytest

from landfall.llm.arrays import ChunkEncoder, Ragged


@pytest.mark.parametrize(
    "limit, expected",
    [
        (100, [b"a", b" b", b" c"]),
        (3, [b"a", b" b", b" c", b" c"]),
        (0, [b"a", b" b", b"a", b" c", b" b", b" c"]),
    ],
)
def test_chunk_cache_respects_limit_without_changing_ids(limit, expected):
    cache_misses = []

    def encode_bytes(chunks):
        cache_misses.extend(chunks.to_binary().to_pylist())
        return chunks.holding(chunks.values.astype(np.uint32))

    encoder = ChunkEncoder(encode_bytes, limit)
    for batch in (["a b b", ""], ["a c b"], [""], [" c"]):
        texts = Ragged.of_bytes(pa.array(batch))
        ids = encoder.encode(texts, texts.values == ord(" "))
        assert [row.tolist() for row in ids] == [list(text.encode()) for text in batch]
    assert cache_misses == expected
