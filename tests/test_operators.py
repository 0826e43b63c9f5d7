"""Generic predicates and relational helpers on small rows, with NULLs."""

from pyspark.sql import functions as F

from strata.functions import predicates as P
from strata.functions.text import concat_text, recode_values, strip_units, surrogate_key, upper_text
from strata.operators import relational as R
from strata.plans import racing_queries as rq


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_predicates_three_valued(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", "12.5"), (2, None, "b", " 9 "), (3, 10, None, "null"), (4, 11, "a", None)],
        "id INT, n INT, s STRING, t STRING")
    assert _ids(df.where(P.equals("s", "a"))) == [1, 4]
    assert _ids(df.where(P.compare("n", "<=", 10))) == [1, 3]
    assert _ids(df.where(P.compare("n", ">", 10))) == [4]
    assert _ids(df.where(P.is_in("n", [5, 11]))) == [1, 4]
    assert _ids(df.where(P.between("n", 5, 10))) == [1, 3]
    assert _ids(df.where(P.all_of(P.equals("s", "a"), P.compare("n", "<", 10)))) == [1]
    assert _ids(df.where(P.any_of(P.equals("id", 2), P.compare("n", ">", 10)))) == [2, 4]
    assert _ids(df.where(P.is_missing("n"))) == [2]
    assert _ids(df.where(P.is_sentinel("t", "null"))) == [3]
    assert _ids(df.where(P.numeric_text("t", ">", 10.0))) == [1]
    assert _ids(df.where(P.numeric_text("t", "==", 9))) == [2]
    assert _ids(df.where(~P.definitely(P.compare("n", ">", 6)))) == [1, 2]


def test_text_helpers(spark):
    df = spark.createDataFrame([("ab", None, "10 years"), ("c", "d", "n/a")], "a STRING, b STRING, e STRING")
    r = df.select(concat_text("a", "b").alias("j"), upper_text("a").alias("u"),
                  strip_units(recode_values("e", {"n/a": "null"}), ["years"]).alias("e2"),
                  surrogate_key("a", "b", separator="|").alias("k")).collect()
    assert [x["j"] for x in r] == [None, "c d"]
    assert [x["u"] for x in r] == ["AB", "C"]
    assert [x["e2"] for x in r] == ["10 ", "null"]
    assert r[0]["k"] is None and len(r[1]["k"]) == 64


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "x", 3.0), (2, "y", None), (3, "x", 1.0)], "id INT, g STRING, v DOUBLE")
    assert R.rename_columns(df, {"g": "grp"}).columns == ["id", "grp", "v"]
    assert R.drop_columns(df, ["v"]).columns == ["id", "g"]
    assert R.count_rows(df).first()["row_count"] == 3
    assert dict(R.count_by(df, ["g"]).collect()) == {"x": 2, "y": 1}
    assert R.distinct_values(df, ["g"]).count() == 2
    top = R.limit_rows(df, 2, [F.col("v").desc_nulls_last(), F.col("id")])
    assert [r["id"] for r in top.collect()] == [1, 3]
    ranked = R.rank_within(df, ["g"], [F.col("v").desc()])
    assert {r["id"]: r["rank"] for r in ranked.collect()} == {1: 1, 3: 2, 2: 1}
    nested = spark.createDataFrame([(1, ("a", "b"))], "id INT, name STRUCT<f: STRING, s: STRING>")
    assert R.flatten_struct(nested, "name").columns == ["id", "f", "s"]
    assert R.add_lineage(df, "src", "2021-01-01").columns[-2:] == ["data_source", "file_date"]


def test_race_classification_is_ordered_by_points(spark, odd_dir):
    rows = rq.race_classification_report(spark, odd_dir).collect()
    assert rows
    pts = [r["points"] for r in rows]
    present = [p for p in pts if p is not None]
    assert present == sorted(present, reverse=True)
    assert all(p is None for p in pts[len(present):])
    assert len({(r["race_year"], r["race_name"]) for r in rows}) == 1
