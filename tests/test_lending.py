import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from strata.plans import lending, lending_queries as lq
from tests.conftest import assert_same, duck

NOW = dt.datetime(2024, 1, 1)

CASES = [
    (lq.normalize_employment_length_report, lq.NORMALIZE_EMPLOYMENT_LENGTH_SQL),
    (lq.employment_length_values_report, lq.EMPLOYMENT_LENGTH_VALUES_SQL),
    (lq.loans_term_or_rate_filter_report, lq.LOANS_TERM_OR_RATE_FILTER_SQL),
    (lq.loans_null_interest_text_report, lq.LOANS_NULL_INTEREST_TEXT_SQL),
    (lq.accounts_missing_credit_limit_report, lq.ACCOUNTS_MISSING_CREDIT_LIMIT_SQL),
    (lq.member_loan_portfolio_report, lq.MEMBER_LOAN_PORTFOLIO_SQL),
    (lq.loan_status_by_grade_report, lq.LOAN_STATUS_BY_GRADE_SQL),
    (lq.loan_rate_by_grade_term_report, lq.LOAN_RATE_BY_GRADE_TERM_SQL),
    (lq.customer_key_collisions_report, lq.CUSTOMER_KEY_COLLISIONS_SQL),
]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_text_cleanup_golden(spark):
    acc = spark.createDataFrame(
        [("n/a",), ("< 1 year",), ("1 year",), ("7 years",), ("10+ years",), (None,)], "emp_length STRING")
    got = [r[0] for r in acc.select(lending.normalize_employment_length("emp_length")).collect()]
    assert got == ["null", "1", "1 ", "7 ", "10", None]


def test_loan_cleaning_golden(spark):
    rows = [("L1", "M1", "A1", 5000.0, "36 months", "12.5%"),
            ("L2", "M1", "A2", 10000000.0, " 60 months", "null"),
            ("L3", "M1", "A3", None, "36 months", None)]
    raw = spark.createDataFrame(rows, "loan_id STRING, mem_id STRING, acc_id STRING, loan_amt DOUBLE, "
                                      "term STRING, interest STRING")
    raw = raw.select("loan_id", "mem_id", "acc_id", "loan_amt", F.col("loan_amt").alias("fnd_amt"), "term",
                     "interest", F.lit(1.0).cast("float").alias("installment"),
                     F.lit(None).cast("date").alias("issue_date"), F.lit("Current").alias("loan_status"),
                     F.lit("car").alias("purpose"), F.lit(None).cast("string").alias("title"),
                     F.lit("cash").alias("disbursement_method"))
    out = {r["loan_id"]: r for r in lending.clean_loans(raw, NOW).collect()}
    assert out["L1"]["loan_key"] == sha("L1M15000.0")
    assert out["L2"]["loan_key"] == sha("L2M11.0E7")
    assert out["L3"]["loan_key"] == "None"
    assert (out["L1"]["term"], out["L2"]["term"]) == ("36 ", " 60 ")
    assert (out["L1"]["interest"], out["L2"]["interest"], out["L3"]["interest"]) == ("12.5", "null", "None")
    assert out["L3"]["loan_amount"] is None and out["L1"]["title"] == "None"
    assert lending.clean_loans(raw).columns == lending.LOAN_COLUMNS


def test_customer_and_account_keys(spark):
    cust = spark.createDataFrame(
        [("C1", "M1", "A", "B", "yes", 23, "CA", "US"), ("C2", "M12", "A", "B", "no", 3, "CA", "US"),
         ("C3", "M1", "A", None, None, None, "CA", None)],
        "cust_id STRING, mem_id STRING, fst_name STRING, lst_name STRING, prm_status STRING, age INT, "
        "state STRING, country STRING")
    keys = [r["customer_key"] for r in lending.clean_customers(cust, NOW).orderBy("customer_id").collect()]
    assert keys[0] == keys[1] == sha("M123CA") and keys[2] is None
    acc = spark.createDataFrame([("A1", None, "L1", None)],
                                "acc_id STRING, mem_id STRING, loan_id STRING, tot_hi_cred_lim FLOAT")
    for c in ("grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status",
              "application_type", "verification_status_joint"):
        acc = acc.withColumn(c, F.lit(None).cast("string"))
    for c in ("annual_inc", "annual_inc_joint"):
        acc = acc.withColumn(c, F.lit(None).cast("float"))
    row = lending.clean_accounts(acc, NOW).first()
    assert row["account_key"] == sha("A1L1") and row["employee_experience"] == ""
    assert row["total_high_credit_limit"] is None and row["member_id"] == ""


def test_customers_aged_table(spark, odd_dir):
    got = lq.customers_aged_18_to_45_report(spark, odd_dir)
    want = duck(odd_dir).sql("SELECT count(*) FROM borrowers WHERE age BETWEEN 18 AND 45").fetchall()[0][0]
    assert got.count() == want
    assert got.columns == lending.CUSTOMER_COLUMNS


def test_default_model_held_out(spark, small_dir):
    from strata.plans import default_model
    res = default_model.score_loans(*(spark.read.parquet(f"{small_dir}/{t}.parquet")
                                      for t in ("loans", "loan_accounts")))
    scores = res.scores
    assert scores.where(F.col("default_probability").isNull()).count() == 0
    assert scores.where((F.col("default_probability") < 0) | (F.col("default_probability") > 1)).count() == 0
    held = duck(small_dir).sql(
        "SELECT count(*) FROM (SELECT DISTINCT loan_id, issue_date FROM loans) l "
        "JOIN (SELECT DISTINCT loan_id FROM loan_accounts) a USING (loan_id) "
        "WHERE year(issue_date) = 2015").fetchall()[0][0]
    assert scores.join(spark.read.parquet(f"{small_dir}/loans.parquet").where(F.year("issue_date") == 2015)
                       .select("loan_id").distinct(), "loan_id").where(F.col("in_training")).count() == 0
    assert held > 0
    if res.held_out_positives >= 100 and res.held_out_negatives >= 100:
        assert res.held_out_auc >= 0.65


def test_key_collision_found(spark):
    # Two made-up members whose key parts run together into the same text.
    cust = spark.createDataFrame(
        [("C1", "M1", "A", "B", "yes", 23, "CA", "US"), ("C2", "M12", "A", "B", "no", 3, "CA", "US"),
         ("C3", "M12", "A", "B", "no", 3, "CA", "US"), ("C4", "M5", "A", "B", "no", 40, "NY", "US")],
        "cust_id STRING, mem_id STRING, fst_name STRING, lst_name STRING, prm_status STRING, age INT, "
        "state STRING, country STRING")
    rows = lending.customer_key_collisions(lending.clean_customers(cust)).collect()
    assert [(r["customer_key"], r["combinations"]) for r in rows] == [(sha("M123CA"), 2)]
