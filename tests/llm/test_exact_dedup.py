import re
from collections import defaultdict
from hashlib import sha256

import pytest

from rigline.llm.columns import row_key, select_documents
from rigline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rigline.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, bag, make_document_rows, table
from tests.plans import explain_plan

# With 4-byte blocks, these texts differ only in their last block, length or block order.
BOUNDARY_TEXTS = [
    *("a" * length for length in (1, 4, 5, 8, 9, 12, 16, 17)),
    *("abcdefgh", "ab cd\tef\ngh", "abcd efgh", "a bcdefgh", "efghabcd", "ABCDEFGH"),
    *(
        "abcdefghijklmnopq",
        "abcdefghijklmnopr",
        "abcdefghijklmnop q",
        "aaéé",
        "aa é é",
        "aaéè",
    ),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    for text, members in groups.items():
        ids = [doc_id for *_, doc_id in sorted(members)]
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("rows", "block_bytes"),
    [(make_document_rows(BOUNDARY_TEXTS * 2), 4), (EDGE_CASE_ROWS, 100_000), ([], 4)],
    ids=["block borders", "odd rows", "empty table"],
)
def test_duplicate_groups_match_full_text_comparison(spark, rows, block_bytes):
    assert bag(find_exact_duplicates(table(spark, rows), block_bytes).collect()) == bag(
        reference_exact_dedup(rows)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "a b", "fr", "x"),
        (1, "a b", "de", "x"),
        (0, "ab", "en", "x"),
        (2, None, None, None),
    ]
    docs = table(spark, rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert bag(row[:4] for row in deduped_df.collect()) == bag([rows[1], rows[3]])


def test_select_documents_shuffles_each_join_side_once(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = table(spark, make_document_rows(["a", "b"]))
    assert (
        explain_plan(select_documents(docs, stage(docs.select(row_key())))).count(
            "Exchange"
        )
        == 2
    )
