from collections import Counter

import pyarrow.parquet as pq

from slopewise.llm import jobs, jobs_sql
from slopewise.llm.digest_index import DigestIndex
from tests.compare import assert_matches_sql
from tests.explain import get_plan_operators
from tests.llm.made_up import (
    DOCS_SCHEMA,
    count_row_values,
    generate_text,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a b",
    "ab",
    " a\x0b\x0c\rb",
    "a\nb\n\n\n",
    "A b",
    "a\xa0b",
]
EDGE_CASE_TEXTS += [
    "é 😀",
    "é😀 ",
    generate_text(0, 200_000),
    generate_text(0, 200_000) + "\n",
    generate_text(0, 200_000) + ".",
]


def add_and_collect_decisions(index: DigestIndex, docs_df) -> Counter:
    return count_row_values(
        index.add(docs_df).collect(), "doc_id", "keep_id", "group_size", "kept"
    )


def test_job_matches_sql(spark, sample_dir, write_tables):
    edge_case_dir = write_tables(
        documents=[{"doc_id": n, "text": t} for n, t in enumerate(EDGE_CASE_TEXTS)]
    )
    for data_dir in (sample_dir, edge_case_dir, write_tables(documents=[])):
        assert_matches_sql(
            jobs.exact_copy_groups(spark, data_dir), jobs_sql.EXACT_COPIES, data_dir
        )


def test_deduplicates_incremental_loads_against_persisted_index(spark, frame, tmp_path):
    first_batch_df = frame(DOCS_SCHEMA, [(5, "old"), (6, "old "), (7, "other")])
    second_batch_df = frame(DOCS_SCHEMA, [(1, "o l d"), (2, "new"), (3, "new")])
    DigestIndex(spark, str(tmp_path), buckets=4).add(first_batch_df)
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, str(tmp_path), buckets=9)
    for _ in range(2):
        expected = [(1, 6, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        assert add_and_collect_decisions(index, second_batch_df) == Counter(expected)
    assert sorted(row.keeper.id for row in index.entries().collect()) == [2, 6, 7]


def test_index_is_bucketed_sorted_and_not_shuffled(spark, frame, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(frame(DOCS_SCHEMA, [(n, str(n)) for n in range(200)]))
    file_digests = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert len(file_digests) == 4 and all(
        digests == sorted(digests) for digests in file_digests
    )

    operators = get_plan_operators(index.lacking(frame("digest binary", [(b"new",)])))
    assert (operators.count("SortMergeJoin"), operators.count("Exchange")) == (1, 1)


def test_copy_preserves_entries_and_writes_one_sorted_file_per_bucket(
    spark, frame, tmp_path
):
    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for start_id in (0, 100):
        index.add(
            frame(DOCS_SCHEMA, [(n, str(n)) for n in range(start_id, start_id + 100)])
        )
    for _ in range(2):
        copied_index = index.copy_to(f"{tmp_path}/new", buckets=5)

    paths = (tmp_path / "new").rglob("*.parquet")
    file_digests = [pq.read_table(path)["digest"].to_pylist() for path in paths]
    assert len(file_digests) == 5 and all(
        digests == sorted(digests) for digests in file_digests
    )
    assert sorted(copied_index.entries().collect()) == sorted(index.entries().collect())


def test_handles_edge_case_rows(spark, frame, tmp_path):
    rows = [(None, "a"), (9, "a"), (None, "b"), (1, "c"), (1, "c"), (1, "d")]
    docs_df = add_conflicting_columns(frame(DOCS_SCHEMA, rows))
    index = DigestIndex(spark, f"{tmp_path}/it's here")
    assert add_and_collect_decisions(index, docs_df) == Counter(
        [(None, 9, 2, False), (9, 9, 2, True), (None, None, 1, True), (1, 1, 1, True)]
        + [(1, 1, 2, True)] * 2
    )
    deduplicated_counts = count_row_values(
        check_and_drop_conflicting_columns(index.add_and_keep(docs_df)),
        "doc_id",
        "text",
    )
    assert deduplicated_counts == Counter([(9, "a"), (None, "b"), (1, "c"), (1, "d")])
