from earshot.llm import queries
from earshot.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from earshot.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.helpers import assert_same_rows, get_physical_plan, run_sql
from tests.llm.samples import (
    documents,
    has_conflicting_columns_intact,
    sort_rows,
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_matches_reference_sql_on_sample_data(either_way, sample_dir):
    result_df = queries.detect_exact_duplicates(either_way, sample_dir)
    assert_same_rows(result_df, run_sql(sample_dir, EXACT_DUPLICATES_SQL))


def test_deduplicates_edge_case_documents(either_way, tmp_path):
    long_text = make_prose(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "Été"),
        (4, "été"),
        (5, "ÉTé"),
        (None, "été"),
        (None, "alone"),
    ]
    rows += [
        (6, long_text),
        (7, long_text + "."),
        (8, "twice"),
        (8, "twice"),
        (8, "reused id"),
    ]
    docs_df = with_conflicting_columns(documents(either_way, rows))
    index = DigestIndex(either_way, str(tmp_path))
    expected = [(1, 2, 2, False), (2, 2, 2, True), (3, 5, 2, False), (4, 4, 2, True)]
    expected += [
        (5, 5, 2, True),
        (None, 4, 2, False),
        (None, None, 1, True),
        (6, 6, 1, True),
    ]
    expected += [(7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, True), (8, 8, 1, True)]
    assert collect_sorted_tuples(
        find_exact_duplicates(docs_df, index), *RESULT_COLUMNS
    ) == sort_rows(expected)
    deduped_df = drop_exact_duplicates(docs_df, index)
    assert collect_sorted_tuples(deduped_df, "doc_id") == sort_rows(
        zip([2, 4, 5, 6, 7, 8, 8, None])
    )
    assert deduped_df.columns == docs_df.columns and has_conflicting_columns_intact(
        deduped_df
    )
    assert drop_exact_duplicates(docs_df.limit(0), index).isEmpty()


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    index_dir = str(tmp_path / "it's here")
    initial_index = DigestIndex(spark, index_dir, buckets=5)
    find_exact_duplicates(documents(spark, [(1, "old"), (2, "OLD")]), initial_index)
    spark.sql(f"DROP TABLE {initial_index.table}")

    index = DigestIndex(spark, index_dir, buckets=9)
    new_batch_df = documents(spark, [(9, "Old"), (3, "new"), (4, "new")])
    for _ in range(2):
        actual = collect_sorted_tuples(
            find_exact_duplicates(new_batch_df, index), *RESULT_COLUMNS
        )
        assert actual == [(3, 4, 2, False), (4, 4, 2, True), (9, 2, 1, False)]
        assert (index.buckets, index.read().count()) == (5, 2)


def test_merge_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    find_exact_duplicates(documents(spark, [(i, str(i)) for i in range(100)]), index)
    plan = get_physical_plan(
        index.merge(spark.range(9).selectExpr("unhex(id) AS digest"), "left_anti")
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert len(list(tmp_path.glob("digests/*.parquet"))) == 5


def test_rebuilt_index_has_one_file_per_bucket_and_same_digests(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    for start in 0, 50:
        find_exact_duplicates(
            documents(spark, [(i, str(i)) for i in range(start, start + 50)]), index
        )
    rebuilt_index = index.rebuilt(str(tmp_path / "new"), buckets=3)
    assert len(list(tmp_path.glob("new/digests/*.parquet"))) == 3
    assert collect_sorted_tuples(rebuilt_index.read()) == collect_sorted_tuples(
        index.read()
    )
    new_batch_df = documents(spark, [(200, "7"), (201, "77"), (202, "777")])
    assert collect_sorted_tuples(
        drop_exact_duplicates(new_batch_df, rebuilt_index), "doc_id"
    ) == [(202,)]
