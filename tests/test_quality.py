import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.operators import cleansing, comparison, quality
from tests.helpers import collect_multiset, create_df, physical_plan, collect_rows

SCHEMA = "copies string, `a.b` string"
VALUE_STRATEGY = st.sampled_from([None, "", "a", "b", "a||b", "|", "A", " "])
TABLE_STRATEGY = st.lists(st.tuples(VALUE_STRATEGY, VALUE_STRATEGY), max_size=25)
few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def joined(row):
    return "||".join(value for value in row if value is not None)


@few_examples
@given(rows=TABLE_STRATEGY, tasks=st.integers(1, 4))
def test_profile_matches_python_reference(spark, rows, tasks):
    df = create_df(spark, rows, SCHEMA).repartition(tasks)

    for exact, group_counts in (
        (True, Counter(rows)),
        (False, Counter(map(joined, rows))),
    ):
        profile = quality.profile_table(df, exact=exact).first()
        assert profile.row_count == len(rows)
        assert profile.null_counts == [
            sum(row[i] is None for row in rows) for i in (0, 1)
        ]
        assert profile.duplicate_groups == sum(
            count > 1 for count in group_counts.values()
        )
        assert profile.surplus_rows == len(rows) - len(group_counts)
    assert collect_multiset(cleansing.deduplicate_rows(df)) == Counter(set(rows))


@few_examples
@given(left=TABLE_STRATEGY, right=TABLE_STRATEGY)
def test_except_operators_match_set_and_multiset_difference(spark, left, right):
    dfs = create_df(spark, left, SCHEMA), create_df(spark, right, SCHEMA)

    assert collect_multiset(comparison.except_distinct(*dfs)) == Counter(
        set(left) - set(right)
    )
    assert collect_multiset(comparison.except_all(*dfs)) == Counter(left) - Counter(
        right
    )


def test_except_all_handles_large_duplicate_counts(spark):
    left_df, right_df = (
        spark.range(count).selectExpr("'same' as value") for count in (45_001, 5_000)
    )

    assert comparison.except_all(left_df, right_df).count() == 40_001


def test_fingerprint_collisions_are_reported_without_dropping_rows(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a||b", "c"),
        ("a", "b||c"),
        (None, None),
        ("", None),
    ]
    df = create_df(spark, rows, SCHEMA)

    assert collect_rows(quality.findings(df)) == [
        ("check null_columns", "Null columns: copies|a.b"),
        ("check duplicates", "Duplicate rows found: 3"),
    ]
    assert quality.profile_table(df, exact=True).first().duplicate_finding is None
    assert (
        cleansing.deduplicate_rows(df).count()
        == quality.find_fingerprint_collisions(df).count()
        == 6
    )


def test_fingerprint_of_typed_values(spark):
    df = create_df(
        spark, [(7, None, "é", True)], "a int, b string, c string, d boolean"
    )

    row = quality.with_fingerprint(df).first()

    assert row.row_concat == "7||é||true"
    assert row.row_sha256 == hashlib.sha256(row.row_concat.encode()).hexdigest()


def test_expected_columns_match_exactly(spark):
    df = create_df(spark, [], "b string, a string, extra string")

    assert quality.missing_columns(df, ["z", "a", "B", "b", "a "]) == ["z", "B", "a "]
    assert collect_rows(quality.get_table_shape(df)) == [(0, 3)]


def test_dropping_rows_with_nulls(spark):
    df = create_df(
        spark, [(None, None), ("NULL", None), ("", float("nan"))], "a string, b double"
    )

    assert cleansing.drop_null_rows(df, "all").count() == 2
    assert cleansing.drop_null_rows(df, "any").count() == 1
    with pytest.raises(ValueError, match="some"):
        cleansing.drop_null_rows(df, "some")


def test_profile_uses_one_scan_and_one_hash_shuffle(spark, sample_dir):
    plan = physical_plan(
        quality.profile_table(spark.read.parquet(f"{sample_dir}/order_feed.parquet"))
    )

    assert plan.count("FileScan") == plan.count("Exchange hashpartitioning") == 1
