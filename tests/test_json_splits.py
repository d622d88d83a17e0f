import json

from pyspark.sql.functions import spark_partition_id

from lakewright.session import temporary_settings
from lakewright.sources import json_files
from lakewright.sources.files import read_files
from tests.expected import assert_rows

SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_splits_document_across_tasks_when_boundaries_fall_inside_strings(spark, land):
    records = [
        {"s": '{["\\' * (n % 20), "deep": [{"x": n}] * (n % 5)} for n in range(300)
    ]
    records[7]["s"] = "{ ] " * 2000
    json_objects = list(map(json.dumps, records))
    expected = [
        "[",
        *(f"{obj}," for obj in json_objects[:-1]),
        f"{json_objects[-1]}]\n",
    ]
    source_dir = land("large.json", f"[{','.join(json_objects)}]")
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        segments_df = json_files._split_documents(
            spark.read.text(source_dir, lineSep="{")
        )
        assert_rows(segments_df.select("segment", "text"), enumerate(expected))
        partition_ids = [
            row.task
            for row in segments_df.withColumn("task", spark_partition_id()).collect()
        ]
    assert max(map(partition_ids.count, partition_ids)) < len(expected) / 3


def test_corrupt_split_quarantines_whole_document_with_broadcast_disabled(spark, land):
    text = json.dumps([{"n": n} for n in range(600)])
    # The corrupt document is synthetic test data.
    land("faulty.json", text.replace("300", "3 0"))
    source_dir = land("sound.json", text)
    with temporary_settings(
        spark,
        {**SMALL_PARTITION_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        result = read_files(spark, source_dir, multiLine=True)
    assert_rows(result.rows(), zip(range(600)))
    assert_rows(result.unreadable().select("segment"), zip(range(601)))
