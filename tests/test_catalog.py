from types import SimpleNamespace

import pytest

from strata.operators import catalog


def test_create_table_as_refuses_existing(spark, scratch):
    catalog.create_database(spark, "ctas_check", f"{scratch}/db")
    df = spark.range(3)
    catalog.create_table_as(df, "ctas_check.t")
    with pytest.raises(Exception):
        catalog.create_table_as(df, "ctas_check.t")
    catalog.replace_table_as(spark.range(5), "ctas_check.t")
    assert spark.table("ctas_check.t").count() == 5
    catalog.reset_database(spark, "ctas_check", f"{scratch}/db2")
    assert catalog.list_tables(spark, "ctas_check").count() == 0


def test_insert_matches_by_position(spark, scratch):
    catalog.create_database(spark, "pos_check", f"{scratch}/db")
    catalog.create_parquet_table(spark, "pos_check.t", "a STRING, b STRING")
    catalog.insert_select(spark.createDataFrame([("x", "y")], "b STRING, a STRING"), "pos_check.t")
    row = spark.table("pos_check.t").first()
    assert (row["a"], row["b"]) == ("x", "y")


def test_drop_partitions_bounds_each_statement():
    statements = []
    session = SimpleNamespace(catalog=SimpleNamespace(tableExists=lambda name: True), sql=statements.append)
    assert catalog.drop_partitions(session, "db.results", "race_id", iter(range(1201)))
    assert [s.count("PARTITION (") for s in statements] == [500, 500, 201]
    assert "(race_id = 0)" in statements[0] and "(race_id = 1200)" in statements[2]


def test_drop_partitions_skips_missing_table(spark):
    assert catalog.drop_partitions(spark, "no_such_db_xyz.results", "race_id", [1]) is False


def test_dynamic_overwrite_of_catalog_table_keeps_other_partitions(spark, scratch):
    catalog.create_database(spark, "dyn_check", f"{scratch}/db")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "race_id BIGINT, v STRING")
    catalog.save_managed_table(df.select("v", "race_id"), "dyn_check.r", partition_by=["race_id"])
    with catalog.dynamic_partition_overwrite(spark):
        catalog.insert_select(spark.createDataFrame([("c", 2)], "v STRING, race_id BIGINT"),
                              "dyn_check.r", overwrite=True)
    assert sorted(tuple(r) for r in spark.table("dyn_check.r").collect()) == [("a", 1), ("c", 2)]


def test_databases_listed_described_and_used(spark, scratch):
    catalog.create_database(spark, "layer_check", f"{scratch}/layer")
    names = [r[0] for r in catalog.list_databases(spark).collect()]
    assert "layer_check" in names
    info = catalog.describe_database(spark, "layer_check")
    assert info.get("Location", "").endswith("/layer")
    before = catalog.current_database(spark)
    try:
        assert catalog.use_database(spark, "layer_check") == "layer_check"
    finally:
        catalog.use_database(spark, before)


def test_partitioned_table_is_filled_without_a_search_for_its_folders(spark, monkeypatch):
    catalog.reset_database(spark, "filled_check")
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "race_id BIGINT, v STRING")
    monkeypatch.setattr(catalog, "save_managed_table", lambda *_, **__: pytest.fail("created from the query"))
    catalog.create_partitioned_table(df, "filled_check.r", ["race_id"])
    assert sorted(r[0] for r in catalog.show_partitions(spark, "filled_check.r").collect()) == ["race_id=1", "race_id=2"]
    assert sorted(map(tuple, spark.table("filled_check.r").collect())) == [("a", 1), ("b", 2), ("c", 2)]
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        catalog.create_partitioned_table(df, "filled_check.r", ["race_id"])
