import hashlib
import re
from collections import Counter, defaultdict

import pytest

from landfall.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    misra_gries,
)
from tests.llm.documents import EDGE_CASE_ROWS, create_documents_df
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *[(100 + n, "a frequent" + " " * (n % 3) + "text") for n in range(60)],
    (102, "a frequent  text"),
    *[(200 + n, f"rare {n // 2}") for n in range(40)],
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (doc_id, text) in enumerate(members):
            yield (doc_id, members[0][0], len(members), rank == 0, digest), text


@pytest.mark.parametrize("counters", [3, 10_000])
def test_frequent_and_rare_duplicates_match_brute_force(spark, counters):
    result_df = find_exact_duplicates(create_documents_df(spark, ROWS), counters)
    assert_same_rows(result_df, [row for row, _ in brute_force_exact_dedup(ROWS)])
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)


@pytest.mark.parametrize("counters", [1, 3])
def test_keeps_one_row_per_text_and_preserves_columns(spark, as_if_large, counters):
    docs = create_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    expected = [
        (row[0], text, "extra") for row, text in brute_force_exact_dedup(ROWS) if row[3]
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "key"), expected)


def test_misra_gries_bounds_summary_size_and_undercount(spark):
    items = [0] * 400 + [1] * 250 + [2 + n % 175 for n in range(350)]
    items_df = create_df(spark, "item long", [(item,) for item in items]).repartition(5)
    estimated_counts = dict(collect_rows(misra_gries(items_df, "item", counters=4)))
    assert len(estimated_counts) <= 4
    for item, count in Counter(items).items():
        assert count - len(items) / 5 <= estimated_counts.get(item, 0) <= count


def test_empty_table(no_docs):
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )
