import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from statistics import mean

import pytest

from lakewright import Table
from lakewright.queries import layout as queries
from lakewright.tables import layout
from lakewright.tables.changes import merge_into
from lakewright.tables.usage import UsageLog, auto_cluster
from lakewright.tables.versioned import VersionedTable
from tests.expected import assert_rows


def group_rows_by_file(df):
    rows_by_file = defaultdict(list)
    for row in df.collect():
        rows_by_file[row.data_file].append(row)
    return list(rows_by_file.values())


def largest_file_share(files):
    return max(map(len, files)) / sum(map(len, files))


def mean_range_coverage(files, column):
    """Return the mean fraction of a column's non-null values within each file's min/max range."""
    file_values = [
        [row[column] for row in rows if row[column] is not None] for rows in files
    ]
    sorted_values = sorted(value for values in file_values for value in values)
    ranges = [(min(values), max(values)) for values in file_values if values]
    return mean(
        bisect_right(sorted_values, hi) - bisect_left(sorted_values, lo)
        for lo, hi in ranges
    ) / len(sorted_values)


def assert_non_overlapping_ranges(files, *columns):
    def sort_key(row):
        return [(row[name] is not None, row[name]) for name in columns]

    ranges = sorted(
        (min(map(sort_key, rows)), max(map(sort_key, rows))) for rows in files
    )
    assert all(previous[1] <= current[0] for previous, current in pairwise(ranges))


def get_file_sizes(table):
    return [file.size_bytes for file in table.data_files().collect()]


@pytest.fixture
def table(lake):
    return Table(lake, "things")


@pytest.mark.parametrize("old_files", [1, 40])
def test_compaction_meets_target_size_and_rerun_adds_no_files(spark, table, old_files):
    df = spark.range(0, 20_000, 1, old_files).selectExpr("id", "xxhash64(id) AS noise")
    table.append(df)
    target_bytes = 60_000
    target_file_count = math.ceil(sum(get_file_sizes(table)) / target_bytes)
    assert layout.compact(table, target_bytes)
    sizes = get_file_sizes(table)
    assert len(sizes) <= 2 * target_file_count and max(sizes) <= 2 * target_bytes
    layout.compact(table, target_bytes)
    assert len(get_file_sizes(table)) <= len(sizes)
    assert_rows(table.read(), df)


def test_compacts_small_sales_files_into_one(spark, tiny_data):
    assert len(group_rows_by_file(queries.compact_small_files(spark, tiny_data))) == 1


@pytest.mark.parametrize("data", ["small_data", "rough_data"])
def test_zorder_narrows_file_ranges_on_both_columns(request, spark, data):
    files = group_rows_by_file(
        queries.zorder_layout(spark, request.getfixturevalue(data))
    )
    assert len(files) >= 16 and largest_file_share(files) <= 0.25
    assert (
        max(
            mean_range_coverage(files, "customer_id"),
            mean_range_coverage(files, "product_id"),
        )
        <= 0.6
    )


@pytest.mark.parametrize("data", ["small_data", "rough_data"])
def test_clustered_files_have_non_overlapping_ranges(request, spark, data):
    files = group_rows_by_file(
        queries.cluster_layout(spark, request.getfixturevalue(data))
    )
    assert len(files) >= 8 and largest_file_share(files) <= 1 / 3
    assert_non_overlapping_ranges(files, "product_key", "order_date")


def test_zorder_distributes_duplicate_rows_across_files(spark, table):
    table.append(
        spark.range(4000).selectExpr("if(id < 2000, 7, id) AS a", "a * a AS b")
    )
    layout.zorder(table, ["a", "b"], min_files=16)
    assert (
        largest_file_share(group_rows_by_file(layout.read_with_file_name(table))) < 0.15
    )


def test_single_column_zorder_uses_linear_sort_order(spark, table):
    table.append(spark.range(1000).selectExpr("string(xxhash64(id)) AS label"))
    layout.zorder(table, ["label"], min_files=4)
    assert_non_overlapping_ranges(
        group_rows_by_file(layout.read_with_file_name(table)), "label"
    )


def test_clustering_columns_are_persisted(spark, table):
    table.append(spark.range(100))
    with pytest.raises(ValueError, match="no clustering columns"):
        layout.cluster(table)
    layout.cluster(table, ["id"])
    table.append(spark.range(100))
    layout.cluster(table, min_files=4)
    assert_non_overlapping_ranges(
        group_rows_by_file(layout.read_with_file_name(table)), "id"
    )


def test_auto_clustering_prefers_selective_filters_to_frequent_ones(spark, table):
    df = spark.range(4000).selectExpr(
        "pmod(hash(id), 500) AS shop", "id > 40 AS open", "id"
    )
    table.append(df)
    assert auto_cluster(table) == []
    usage_log = UsageLog(table)
    assert_rows(usage_log.scan({"shop": (7, 9)}), df.filter("shop BETWEEN 7 AND 9"))
    for _ in range(3):
        usage_log.scan({"open": (True, True), "id": (0, 3990)})
    assert auto_cluster(table, min_files=8) == ["shop"]
    assert (
        mean_range_coverage(
            group_rows_by_file(layout.read_with_file_name(table)), "shop"
        )
        < 0.15
    )
    assert_rows(table.read(), df)


def test_maintenance_reduces_file_count_then_reclaims_storage(spark, tiny_data):
    stages = {
        row.stage: row
        for row in queries.table_maintenance_job(spark, tiny_data).collect()
    }
    source_files_df = (
        spark.read.parquet(f"{tiny_data}/order_feed.parquet")
        .select("file_name")
        .distinct()
    )
    assert (
        stages["compacted"].data_files
        < source_files_df.count()
        <= stages["loaded"].data_files
    )
    assert 0 < stages["expired"].stored_bytes < stages["loaded"].stored_bytes
    assert stages["loaded"].stored_bytes < stages["ordered"].stored_bytes


def test_reclustering_preserves_zorder(spark, table):
    table.append(spark.range(4096).selectExpr("id % 64 AS x", "id DIV 64 AS y"))
    layout.zorder(table, ["x", "y"], min_files=16)
    layout.cluster(table, min_files=16)
    assert (
        mean_range_coverage(group_rows_by_file(layout.read_with_file_name(table)), "y")
        < 0.6
    )


def test_full_table_merge_clusters_by_key_so_next_merge_prunes_files(
    spark, lake, monkeypatch
):
    def with_noise(ids_df, seed):
        return ids_df.selectExpr("id", f"xxhash64(id, {seed}) AS noise")

    monkeypatch.setattr(layout, "TARGET_FILE_BYTES", 16_000)
    fact_table = VersionedTable(lake, "facts", files_per_batch=1)
    fact_table.append(with_noise(spark.range(4000), 0).repartition(4))
    merge_into(fact_table, with_noise(spark.range(4000), 1), ["id"])
    assert_non_overlapping_ranges(
        group_rows_by_file(layout.read_with_file_name(fact_table)), "id"
    )

    files_before = set(fact_table.data_files().collect())
    merge_into(fact_table, with_noise(spark.range(50), 2), ["id"])
    assert (
        len(files_before) > 2
        and len(files_before - set(fact_table.data_files().collect())) == 1
    )
    assert_rows(fact_table.read(), with_noise(spark.range(4000), "if(id < 50, 2, 1)"))


def test_merge_preserves_zorder(spark, table, monkeypatch):
    monkeypatch.setattr(layout, "TARGET_FILE_BYTES", 2_000)
    grid_df = spark.range(4096).selectExpr("id", "id % 64 AS x", "id DIV 64 AS y")
    table.append(grid_df.filter("id % 3 = 0"))
    layout.zorder(table, ["x", "y"])
    merge_into(table, grid_df, ["id"])
    files = group_rows_by_file(layout.read_with_file_name(table))
    assert max(mean_range_coverage(files, "x"), mean_range_coverage(files, "y")) < 0.6
    assert_rows(table.read(), grid_df)


def test_empty_merge_into_zordered_table_leaves_rows_unchanged(spark, lake):
    fact_table = VersionedTable(lake, "facts")
    grid_df = spark.range(9).selectExpr("id", "id % 3 AS x")
    fact_table.append(grid_df)
    layout.zorder(fact_table, ["id", "x"])
    merge_into(fact_table, grid_df.filter("false"), ["id"])
    assert_rows(fact_table.read(), grid_df)
