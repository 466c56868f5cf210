import random
import re
from itertools import combinations

import pytest

from landfall.llm.near_dedup import NearDedup
from tests.llm.documents import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows


def brute_force_near_dedup(rows, shingle_words):
    """Return (doc_id, n_shingles, component_id, kept) using exact all-pairs shingle similarity."""
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_words]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    roots = [
        min(component, key=lambda i: (ids[i] is None, ids[i] or 0, i))
        for component in components
    ]
    return [
        (ids[i], len(shingle_sets[i]), ids[root], i == root)
        for i, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)

    def random_words(count):
        return [f"w{rng.getrandbits(40)}" for _ in range(count)]

    def mutate_words(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_words(1)[0]
        return words

    original = random_words(300)
    prefix = random_words(200)
    chain = random_words(900)
    borderline = random_words(103)
    texts = [
        *[mutate_words(original, rng.randrange(1, 12)) for _ in range(120)],
        *[prefix + random_words(rng.randrange(15, 90)) for _ in range(80)],
        *[chain[start : start + 200] for start in range(0, 700, 20)],
        *[borderline, borderline[:83], borderline[21:]],
        *[random_words(count) for count in range(1, 40)],
        *[
            ["Short", "TEXT"],
            ["short", "text"],
            ["É"],
            ["é"],
            mutate_words(LONG_TEXT.split(), 200),
        ],
    ]
    rng.shuffle(texts)
    return [
        *EDGE_CASE_ROWS,
        *[(100 + n, " ".join(words)) for n, words in enumerate(texts)],
    ]


def test_components_match_brute_force_with_hot_keys_and_many_tiles(
    spark, as_if_large, rows
):
    result_df = NearDedup(shingle_words=4, block_members=24).find(
        create_documents_df(spark, rows)
    )
    assert_same_rows(result_df, brute_force_near_dedup(rows, shingle_words=4))


def test_keeps_one_row_per_component_and_preserves_columns(spark, rows):
    docs = create_documents_df(spark, rows)
    deduped_df = NearDedup().drop(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (doc_id, "extra")
        for doc_id, _, _, is_kept in brute_force_near_dedup(rows, 5)
        if is_kept
    ]
    assert_same_rows(deduped_df.select("doc_id", "node"), expected)


def test_sketch_threshold_allows_for_estimation_error():
    assert NearDedup(sketch_size=64).sketch_percent < NearDedup().sketch_percent == 59
    with pytest.raises(ValueError, match="too small"):
        assert NearDedup(sketch_size=4).sketch_percent


def test_empty_table(no_docs):
    assert NearDedup().find(no_docs).isEmpty()
