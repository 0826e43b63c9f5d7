"""Readers and writers on small files the tests write, including odd rows."""

import json
import os

from pyspark.sql import functions as F

from strata.functions.dates import combine_date_time
from strata.layout import Layout
from strata.plans import racing
from strata.sources import feeds, readers, sinks


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_header_skips_first_line_of_every_file(spark, scratch):
    schema = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
    _write(f"{scratch}/laps/a.csv", "1,10,1,2,1:30.000,90000\n1,10,2,2,1:29.000,89000\n")
    _write(f"{scratch}/laps/b.csv", "2,11,1,x,1:31.000,91000\n2,11,2,3,1:31.500,91500\n")
    with_header = readers.read_csv_typed(spark, f"{scratch}/laps", schema, header=True)
    assert with_header.count() == 2
    without = readers.read_csv_typed(spark, f"{scratch}/laps", schema, header=False)
    assert without.count() == 4
    # Text in an integer field becomes NULL and the row stays.
    assert without.where(F.col("position").isNull()).count() == 1


def test_json_lines_nested_and_multiline(spark, scratch):
    # Made-up drivers: one with no surname, one with a leading space in it.
    lines = [{"driverId": 1, "driverRef": "a", "name": {"forename": "Ann", "surname": None}},
             {"driverId": 2, "driverRef": "b", "name": {"forename": "Bo", "surname": " Lee"}}]
    _write(f"{scratch}/drivers/d.json", "\n".join(json.dumps(x) for x in lines))
    d = readers.read_json_lines(spark, f"{scratch}/drivers", feeds.DRIVERS_SCHEMA)
    names = dict(racing.processed_drivers(d, "s", "2021-01-01").select("driver_id", "name").collect())
    assert names == {1: None, 2: "Bo  Lee"}
    doc = [{"raceId": 1, "driverId": 10, "stop": 1, "lap": 12, "time": "14:01:00",
            "duration": "22.100", "milliseconds": 22100},
           {"raceId": 1, "driverId": 10, "stop": 2, "lap": 30, "time": "14:31:00",
            "duration": "1:02.000", "milliseconds": 62000}]
    _write(f"{scratch}/pits/part=1/p.json", json.dumps(doc, indent=2))
    _write(f"{scratch}/pits/part=2/p.json", json.dumps(doc[:1], indent=2))
    p = readers.read_json_multiline(spark, f"{scratch}/pits", feeds.PIT_STOPS_SCHEMA)
    assert p.count() == 3 and p.columns == [f.split(" ")[0] for f in feeds.PIT_STOPS_SCHEMA.split(", ")]


def test_inferred_json_sorts_columns(spark, scratch):
    _write(f"{scratch}/u/a.json", '{"driverId": 5, "dob": "1990-01-01", "file_date": "2021-01-03"}\n')
    df = readers.read_json_inferred(spark, f"{scratch}/u")
    assert df.columns == ["dob", "driverId", "file_date"]
    assert dict(df.dtypes)["driverId"] == "bigint"


def test_race_timestamp_invalid_time_is_null(spark):
    df = spark.createDataFrame([("2020-03-01", "14:10:00"), ("2020-03-01", "TBC"), ("2020-03-01", None)],
                               "d STRING, t STRING").withColumn("d", F.to_date("d"))
    got = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert got[0] is not None and got[1] is None and got[2] is None


def test_partition_reload_modes(spark, scratch):
    schema = "race_id BIGINT, v STRING"
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "d")], schema)
    second = spark.createDataFrame([(2, "e"), (3, "f"), (3, "g")], schema)

    def counts(path):
        return dict(spark.read.parquet(path).groupBy("race_id").count().collect())

    sinks.replace_partitions(first, f"{scratch}/w6", ["race_id"])
    sinks.replace_partitions(second, f"{scratch}/w6", ["race_id"])
    assert counts(f"{scratch}/w6") == {1: 2, 2: 1, 3: 2}
    sinks.replace_partitions(second, f"{scratch}/w6", ["race_id"])
    assert counts(f"{scratch}/w6") == {1: 2, 2: 1, 3: 2}
    sinks.write_partitioned_append(first, f"{scratch}/w5", ["race_id"])
    sinks.write_partitioned_append(second, f"{scratch}/w5", ["race_id"])
    assert counts(f"{scratch}/w5") == {1: 2, 2: 3, 3: 2}
    sinks.write_partitioned_overwrite(first, f"{scratch}/w4", ["race_id"])
    sinks.write_partitioned_overwrite(second, f"{scratch}/w4", ["race_id"])
    assert counts(f"{scratch}/w4") == {2: 1, 3: 2}


def test_partition_filter_reaches_scan(spark, scratch):
    df = spark.createDataFrame([(2019, 1), (2020, 2)], "race_year INT, race_id BIGINT")
    sinks.write_partitioned_overwrite(df, f"{scratch}/races", ["race_year"])
    one = readers.read_parquet_partitioned(spark, f"{scratch}/races", F.col("race_year") == 2020)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2020" in plan
    assert [r["race_id"] for r in one.collect()] == [2]


def test_layout_paths():
    lake = Layout.under("s3a://bucket/lake/")
    assert lake.processed_path("results") == "s3a://bucket/lake/processed/results"
    assert lake.checkpoint_path("x") == "s3a://bucket/lake/checkpoints/x"


def test_partitioned_writes_keep_their_task_count(spark, scratch):
    # Few rows but many partition values: adaptive execution would coalesce
    # a plain shuffle into one task and write every folder from it.
    df = spark.range(400).select((F.col("id") % 200).alias("race_id"), F.col("id").alias("v"))
    clustered = sinks.cluster_for_write(df, ["race_id"])
    clustered.write.format("noop").mode("overwrite").save()
    plan = clustered._jdf.queryExecution().executedPlan().toString()
    assert clustered.rdd.getNumPartitions() == sinks.write_parallelism(df)
    assert "coalesced" not in plan.lower()
    sinks.replace_partitions(df, f"{scratch}/many", ["race_id"])
    assert spark.read.parquet(f"{scratch}/many").select("race_id").distinct().count() == 200


def test_damaged_csv_lines_are_kept_whole(spark, scratch):
    """Made-up lines: good, empty fields, a missing and a further field, and unreadable numbers."""
    path = f"{scratch}/laps.csv"
    lines = ["id,name,n", "1,a,5", "2,,", "3,b", "4,c,5,", "x,d,5", "5,e,5.5", "6,f,99999999999", "", "id,name,n"]
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    found = readers.read_csv_checked(spark, path, "id BIGINT, name STRING, n INT").collect()
    assert [(r.line, r.reason) for r in found] == [
        ("1,a,5", None), ("2,,", None), ("3,b", "fields"), ("4,c,5,", "fields"), ("x,d,5", "value"), ("5,e,5.5", "value"),
        ("6,f,99999999999", "value"), ("", "fields")]
    assert [tuple(r)[:3] for r in found if r.reason is None] == [(1, "a", 5), (2, None, None)]


def test_checked_lines_are_split_once(spark, scratch):
    spark.createDataFrame([("1,2",), ("3,x",), ("4",)], "value string").write.text(f"{scratch}/lines")
    good = readers.read_csv_checked(spark, f"{scratch}/lines", "a INT, b INT").where("reason IS NULL")
    assert [tuple(r) for r in good.collect()] == [(1, 2, "1,2", None)]
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(value") == 1


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    spark.range(200).select("id", F.col("id").alias("race_id")).write.partitionBy("race_id").parquet(f"{scratch}/many")
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    context = spark.sparkContext
    context.setJobGroup("listing", "list folders")
    try:
        assert readers.read_parquet(spark, f"{scratch}/many").count() == 200
        assert spark.conf.get(key) == "10000"
        tracker = context.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
        assert max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * context.defaultParallelism
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
        spark.conf.set(key, before)
