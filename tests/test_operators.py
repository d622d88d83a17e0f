import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from lakewright.operators.components import connected_components
from lakewright.operators.keys import ForeignKey, find_key_violations, count_orphans
from lakewright.operators.quality import Expectations
from lakewright.operators.ranges import ValueRanges
from lakewright.operators.rows import Reshape, split_rows
from lakewright.operators.sampling import exact_sample
from lakewright.operators.schema import (
    conform_to_schema,
    cast_with_rescued_data,
    widen_type,
)
from lakewright.operators.skew import (
    with_preceding_max,
    with_group_size,
    with_next_value,
)
from lakewright.sqltext import as_schema
from tests.expected import assert_rows


def test_split_routes_null_condition_rows_to_excluded(frame):
    included_df, excluded_df = split_rows(
        frame([(30,), (-1,), (None,)], "age int"), "age >= 0"
    )
    assert_rows(included_df, [(30,)])
    assert_rows(excluded_df, [(-1,), (None,)])


@pytest.mark.parametrize("condition", ["", "  ", None])
def test_split_with_empty_condition_includes_all_rows(frame, condition):
    df = frame([(1,), (None,)], "age int")
    included_df, excluded_df = split_rows(df, condition)
    assert_rows(included_df, df)
    assert excluded_df.isEmpty() and excluded_df.schema == df.schema


def test_reshape_treats_dotted_column_names_literally(frame):
    df = frame(
        [("1", "x", 1, 0), ("1", "X", 1, 5), (None, "y", 2, 0)],
        "`a.b` string, `c.d` string, `e.f` int, `g.h` int",
    )
    reshaped_df = Reshape(
        rename={"c.d": "label"},
        cast={"a.b": "int"},
        derive={"label": "upper(label)", "size": "CASE WHEN `a.b` > 0 THEN 'big' END"},
        drop=["g.h"],
        drop_incomplete=True,
        distinct=True,
    ).apply(df)
    assert reshaped_df.columns == ["a.b", "label", "e.f", "size"]
    assert_rows(reshaped_df, [(1, "X", 1, "big")])


def test_value_ranges_are_balanced_on_sparse_values(spark):
    df = spark.range(4000).selectExpr(
        "id * id * id AS n", "concat('k', id * 7919 % 4000) AS s"
    )
    for column, ranges in zip(df.columns, ValueRanges.of(df, df.columns, 10)):
        bucketed_df = df.select(column, ranges.last_holding(col(column)))
        range_ids = [range_id for _, range_id in sorted(bucketed_df.collect())]
        assert range_ids == sorted(range_ids)
        assert len(set(range_ids)) == 10 and max(Counter(range_ids).values()) < 600


def test_skew_aware_windows_match_standard_windows_on_hot_key(frame):
    rng = random.Random(1)
    positions = rng.sample(range(-(10**12), 10**12), 900)
    df = frame(
        [
            (rng.choice([1, 1, None, n % 40]), n, rng.choice([None, n % 997]))
            for n in positions
        ],
        "key int, position bigint, value int",
    )
    window = Window.partitionBy("key").orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_rows(
        with_next_value(df, ["key"], "position", "next"),
        df.withColumn("next", lead("position").over(window)),
    )
    assert_rows(
        with_preceding_max(df, ["key"], "position", "value", "top"),
        df.withColumn("top", F.max("value").over(preceding_window)),
    )


def test_group_sizes_are_summed_across_salts(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id) AS key")
    sizes_df = with_group_size(df, "key", "id", "size").select("id", "size")
    assert_rows(sizes_df, [(n, 200 if n < 200 else 1) for n in range(300)])


def test_connected_components_match_brute_force(frame):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2100)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(
        frame([*edges, (None, 9000)], "a bigint, b bigint"), "a", "b"
    )
    assert_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_connected_components_handle_empty_graph(frame):
    assert connected_components(frame([], "a bigint, b bigint"), "a", "b").isEmpty()


@pytest.mark.parametrize(("size", "wanted"), [(0, 0), (12, 0), (13, 1), (2525, 202)])
def test_exact_sample_has_expected_size_and_is_partition_independent(
    spark, size, wanted
):
    sample_df = exact_sample(spark.range(size), Fraction(8, 100), 42, "number")
    assert sorted(row.number for row in sample_df.collect()) == list(
        range(1, wanted + 1)
    )
    assert_rows(
        exact_sample(spark.range(size).repartition(3), Fraction(8, 100), 42, "n"),
        sample_df,
    )


def test_exact_sample_is_uniformly_distributed(spark):
    sample = exact_sample(spark.range(20_000), Fraction(1, 10), 1, "number").collect()
    assert all(
        400 < count < 600
        for count in Counter(row.id // 5000 for row in sample).values()
    )


def test_type_widening_recurses_into_nested_fields(spark):
    old_schema = as_schema(
        "a int, b bigint, c struct<x: int>, d array<int>, e date, f bigint"
    )
    new_schema = as_schema(
        "g string, a bigint, b double, c struct<y: string, x: double>, d array<bigint>, e int,"
        " f decimal(20,0)"
    )
    assert widen_type(old_schema, new_schema) == as_schema(
        "a bigint, b double, c struct<x: double, y: string>, d array<bigint>, e string,"
        " f decimal(38,0), g string"
    )


def test_conform_matches_nested_fields_by_name(frame):
    df = frame(
        [({"y": "a", "x": 1}, [{"p": 1}], {"q": 1}), (None, None, None)],
        "s struct<y: string, x: int>, l array<struct<p: int>>, t struct<q: int>",
    )
    conformed_df = conform_to_schema(
        df,
        "t string, s struct<x: double, z: int, y: string>, l array<struct<o: int, p: bigint>>,"
        " n int",
    )
    assert_rows(
        conformed_df, [('{"q":1}', (1.0, None, "a"), [(None, 1)], None), (None,) * 4]
    )


def test_rescued_data_captures_failed_casts_and_undeclared_columns(frame):
    raw_df = frame(
        [("1", "2", None), ('x"\\', None, "é"), (None, "2.5", None)],
        "b string, c string, a string",
    )
    assert_rows(
        cast_with_rescued_data(raw_df, "b int, c int, d date"),
        [
            (1, 2, None, None),
            (None, None, None, '{"a":"é","b":"x\\"\\\\"}'),
            (None, None, None, '{"c":"2.5"}'),
        ],
    )


def test_expectations_count_null_results_as_failures(frame):
    expectations = Expectations({"has_id": "id IS NOT NULL", "positive": "n > 0"})
    df = frame([(1, 1), (None, -1), (2, None)], "id int, n int")
    assert_rows(expectations.split(df).kept, [(1, 1)])
    assert_rows(expectations.tally(df), [("has_id", 2, 1, 2), ("positive", 1, 2, 2)])


def test_key_violations_distinguish_duplicates_from_conflicts(frame):
    rows = [
        (1, 1, "a"),
        (1, 1, "a"),
        (1, 2, "a"),
        (1, 2, None),
        (1, 3, "a"),
        (None, 3, "a"),
    ]
    assert_rows(
        find_key_violations(frame(rows, "a int, b int, c string"), ["a", "b"]),
        [
            ("1|1", "repeated", 2, 1),
            ("1|2", "repeated", 2, 2),
            ("NULL|3", "null_key", 1, 1),
        ],
    )


def test_orphan_counts_ignore_nulls_and_duplicate_parent_keys(frame):
    tables = {
        "child": frame([(1,), (1,), (9,), (9,), (None,)], "p int"),
        "parent": frame([(1,), (1,), (None,)], "id int"),
        "empty": frame([], "p int"),
    }
    foreign_keys = [
        ForeignKey(name, name, "p", "parent", "id") for name in ("child", "empty")
    ]
    assert_rows(
        count_orphans(tables, foreign_keys),
        [("child", 4, 1, 2, 1), ("empty", 0, 0, 0, 0)],
    )
