"""Lending reports run over raw lending tables delivered as Parquet.

Each function takes ``(spark, tables_dir)`` with one ``<feed>.parquet`` per
raw feed. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables; tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from strata.layout import Layout
from strata.operators import catalog
from strata.plans import default_model, lending
from strata.session import new_database_name
from strata.sources.readers import read_raw_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_raw_table(spark, tables_dir, name)


# Every loan's balance followed payment by payment.
REPAYMENT_SCHEDULE_SQL = """
WITH RECURSIVE terms AS (
    SELECT DISTINCT loan_id, CAST(fnd_amt AS DOUBLE) AS funded, CAST(installment AS DOUBLE) AS installment,
           issue_date, TRY_CAST(trim(replace(term, 'months', '')) AS INTEGER) AS months,
           TRY_CAST(trim(replace(interest, '%', '')) AS DOUBLE) / 1200 AS rate
    FROM loans
),
paid AS (
    SELECT loan_id, 0 AS k, funded AS balance, 0.0::DOUBLE AS interest, 0.0::DOUBLE AS principal
    FROM terms WHERE months IS NOT NULL AND rate IS NOT NULL
    UNION ALL
    SELECT p.loan_id, p.k + 1, p.balance - x.principal, p.balance * t.rate, x.principal
    FROM paid p JOIN terms t USING (loan_id),
    LATERAL (SELECT CASE WHEN p.k + 1 = t.months THEN p.balance
                         ELSE least(t.installment - p.balance * t.rate, p.balance) END AS principal) x
    WHERE p.k < t.months AND p.balance >= 0.005
)
SELECT CAST(date_trunc('month', issue_date) + to_months(k) AS DATE) AS due_month, count(*) AS loans_due,
       sum(interest) AS interest_due, sum(principal) AS principal_due
FROM paid JOIN terms USING (loan_id) WHERE k > 0 GROUP BY ALL
"""

NORMALIZE_EMPLOYMENT_LENGTH_SQL = """
SELECT acc_id, emp_length,
       replace(replace(CASE emp_length WHEN 'n/a' THEN 'null' WHEN '< 1 year' THEN '1'
                       WHEN '10+ years' THEN '10' ELSE emp_length END, 'years', ''), 'year', '')
           AS employee_experience
FROM loan_accounts
"""

EMPLOYMENT_LENGTH_VALUES_SQL = """
SELECT emp_length,
       coalesce(replace(replace(CASE emp_length WHEN 'n/a' THEN 'null' WHEN '< 1 year' THEN '1'
                       WHEN '10+ years' THEN '10' ELSE emp_length END, 'years', ''), 'year', ''), '')
           AS cleaned_value
FROM (SELECT DISTINCT emp_length FROM loan_accounts)
"""

LOANS_TERM_OR_RATE_FILTER_SQL = """
WITH cleaned AS (
    SELECT loan_id, replace(term, 'months', '') AS term,
           coalesce(replace(interest, '%', ''), 'None') AS interest
    FROM loans
)
SELECT loan_id, term, interest FROM cleaned
WHERE TRY_CAST(trim(term) AS DOUBLE) = 36 OR TRY_CAST(trim(interest) AS DOUBLE) > 10.0
"""

LOANS_NULL_INTEREST_TEXT_SQL = "SELECT loan_id, interest FROM loans WHERE interest = 'null'"

ACCOUNTS_MISSING_CREDIT_LIMIT_SQL = """
SELECT acc_id AS account_id,
       sha256(coalesce(acc_id, '') || coalesce(mem_id, '') || coalesce(loan_id, '')) AS account_key
FROM loan_accounts WHERE tot_hi_cred_lim IS NULL
"""

MEMBER_LOAN_PORTFOLIO_SQL = """
WITH l AS (SELECT DISTINCT * FROM loans),
per_member AS (
    SELECT mem_id, count(*) AS loan_count, sum(loan_amt) AS total_loan_amount,
           min(issue_date) AS first_issue_date, max(issue_date) AS last_issue_date,
           count(CASE WHEN loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)',
                                           'Late (31-120 days)') THEN 1 END) AS open_loans
    FROM l GROUP BY mem_id
),
home AS (SELECT mem_id, min(state) AS state FROM borrowers GROUP BY mem_id)
SELECT p.*, h.state FROM per_member p LEFT JOIN home h ON p.mem_id = h.mem_id
"""

LOANS_WITH_ACCOUNTS_SQL = """
SELECT l.*, a.grade, a.sub_grade
FROM (SELECT DISTINCT * FROM loans) l
JOIN (SELECT DISTINCT * FROM loan_accounts) a ON l.loan_id = a.loan_id
"""

LOAN_STATUS_BY_GRADE_SQL = f"""
WITH j AS ({LOANS_WITH_ACCOUNTS_SQL}),
c AS (
    SELECT grade, count(*) AS loans,
           count(CASE WHEN loan_status = 'Fully Paid' THEN 1 END) AS fully_paid,
           count(CASE WHEN loan_status IN ('Charged Off', 'Default') THEN 1 END) AS charged_off
    FROM j GROUP BY grade
)
SELECT grade, loans, fully_paid, charged_off,
       CASE WHEN charged_off + fully_paid > 0
            THEN charged_off::DOUBLE / (charged_off + fully_paid) END AS charged_off_rate
FROM c
"""

LOAN_RATE_BY_GRADE_TERM_SQL = f"""
WITH j AS (
    SELECT sub_grade, TRY_CAST(trim(replace(term, 'months', '')) AS INTEGER) AS term_months,
           TRY_CAST(trim(replace(interest, '%', '')) AS DOUBLE) AS rate
    FROM ({LOANS_WITH_ACCOUNTS_SQL})
)
SELECT sub_grade, term_months, count(*) AS loan_count, avg(rate) AS mean_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM j GROUP BY sub_grade, term_months
"""


CUSTOMER_KEY_COLLISIONS_SQL = """
WITH parts AS (
    SELECT DISTINCT sha256(mem_id || CAST(age AS VARCHAR) || state) AS customer_key, mem_id, age, state
    FROM borrowers WHERE mem_id IS NOT NULL AND age IS NOT NULL AND state IS NOT NULL
)
SELECT customer_key, count(*) AS combinations FROM parts GROUP BY customer_key HAVING count(*) > 1
"""


def normalize_employment_length_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    accounts = _t(spark, tables_dir, "loan_accounts")
    return accounts.select(
        "acc_id", "emp_length",
        lending.normalize_employment_length("emp_length").alias("employee_experience"),
    )


def employment_length_values_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.employment_length_values(_t(spark, tables_dir, "loan_accounts"))


def loans_term_or_rate_filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.loans_term_or_rate(lending.clean_loans(_t(spark, tables_dir, "loans")))


def loans_null_interest_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.loans_with_null_text(_t(spark, tables_dir, "loans"))


def accounts_missing_credit_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.accounts_missing_credit_limit(
        lending.clean_accounts(_t(spark, tables_dir, "loan_accounts"))
    )


def member_loan_portfolio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.member_loan_portfolio(_t(spark, tables_dir, "loans"), _t(spark, tables_dir, "borrowers"))


def loan_status_by_grade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.loan_status_by_grade(_t(spark, tables_dir, "loans"),
                                        _t(spark, tables_dir, "loan_accounts"))


def loan_rate_by_grade_term_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.loan_rate_by_grade_term(_t(spark, tables_dir, "loans"),
                                           _t(spark, tables_dir, "loan_accounts"))


def loan_default_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on labelled loans outside the held-out year, score every
    joined loan, and record the held-out ROC area next to the scores."""
    result = default_model.score_loans(_t(spark, tables_dir, "loans"),
                                       _t(spark, tables_dir, "loan_accounts"))
    layout = Layout.fresh(spark, "loan_default_model")
    spark.createDataFrame(
        [(result.held_out_auc, result.held_out_positives, result.held_out_negatives)],
        "held_out_auc DOUBLE, held_out_charged_off BIGINT, held_out_fully_paid BIGINT",
    ).write.parquet(layout.presentation_path("loan_default_model_metrics"))
    log.warning("loan default model: held-out ROC area %s (%s charged off, %s paid)",
                result.held_out_auc, result.held_out_positives, result.held_out_negatives)
    scores_path = layout.presentation_path("loan_default_scores")
    result.scores.write.parquet(scores_path)
    return spark.read.parquet(scores_path)


def customers_aged_18_to_45_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create or replace a catalog table of cleaned customers aged 18 to 45
    and read it back."""
    layout = Layout.fresh(spark, "customers_aged_18_to_45")
    database = new_database_name("lending_cleaned")
    catalog.create_database(spark, database, layout.cleaned)
    name = f"{database}.customers_18_to_45"
    cleaned = lending.clean_customers(_t(spark, tables_dir, "borrowers"))
    catalog.replace_table_as(lending.customers_aged(cleaned), name)
    return spark.table(name)


def customer_key_collisions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.customer_key_collisions(lending.clean_customers(_t(spark, tables_dir, "borrowers")))


def repayment_schedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.repayment_schedule(_t(spark, tables_dir, "loans"))


def loss_reserve_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.loss_reserve(_t(spark, tables_dir, "loans"), _t(spark, tables_dir, "loan_accounts"))


def default_patterns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.default_patterns(_t(spark, tables_dir, "loans"), _t(spark, tables_dir, "loan_accounts"))


def lending_catalog_setup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = lending.clean_customers(_t(spark, tables_dir, "borrowers"))
    return lending.set_up_catalog(spark, customers, Layout.fresh(spark, "lending_catalog_setup"))


# Balances followed payment by payment up to the latest issue date.
LOSS_RESERVE_SQL = f"""
WITH RECURSIVE terms AS (
    SELECT DISTINCT loan_id, acc_id, loan_status, CAST(fnd_amt AS DOUBLE) AS funded, CAST(installment AS DOUBLE) AS installment,
           TRY_CAST(trim(replace(term, 'months', '')) AS INTEGER) AS months,
           TRY_CAST(trim(replace(interest, '%', '')) AS DOUBLE) / 1200 AS rate,
           datediff('month', issue_date, (SELECT max(issue_date) FROM loans)) AS due
    FROM loans
),
paid AS (
    SELECT loan_id, 0 AS k, funded AS balance FROM terms
    UNION ALL
    SELECT p.loan_id, p.k + 1, p.balance - CASE WHEN p.k + 1 = t.months THEN p.balance
                                                ELSE least(t.installment - p.balance * t.rate, p.balance) END
    FROM paid p JOIN terms t USING (loan_id) WHERE t.rate IS NOT NULL AND p.k < least(t.months, t.due) AND p.balance >= 0.005
),
owed AS (SELECT loan_id, arg_max(balance, k) AS balance FROM paid GROUP BY loan_id)
SELECT a.grade, count(*) AS open_loans, sum(o.balance) AS outstanding, any_value(g.charged_off_rate) AS charged_off_rate,
       sum(o.balance) * any_value(g.charged_off_rate) AS reserve
FROM terms t JOIN owed o USING (loan_id) LEFT JOIN (SELECT DISTINCT acc_id, grade FROM loan_accounts) a ON t.acc_id = a.acc_id
LEFT JOIN ({LOAN_STATUS_BY_GRADE_SQL}) g ON g.grade = a.grade
WHERE t.loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')
GROUP BY a.grade
"""

DEFAULT_PATTERNS_SQL = """
WITH j AS (
    SELECT a.grade, trim(l.term) AS term, l.purpose, a.home_ownership, a.verification_status, a.application_type,
           year(l.issue_date) = 2015 AS held, l.loan_status <> 'Fully Paid' AS bad
    FROM (SELECT DISTINCT * FROM loans) l JOIN (SELECT DISTINCT * FROM loan_accounts) a ON l.acc_id = a.acc_id
    WHERE l.loan_status IN ('Fully Paid', 'Charged Off', 'Default')
),
t AS (SELECT count(*) FILTER (NOT held) AS n, count(*) FILTER (NOT held AND bad) AS b,
             count(*) FILTER (held) AS hn, count(*) FILTER (held AND bad) AS hb FROM j),
p AS (SELECT grade, term, purpose, home_ownership, verification_status, application_type,
             count(*) FILTER (NOT held) AS n, count(*) FILTER (NOT held AND bad) AS b,
             count(*) FILTER (held) AS hn, count(*) FILTER (held AND bad) AS hb
      FROM j GROUP BY CUBE (grade, term, purpose, home_ownership, verification_status, application_type)
      HAVING grouping_id(grade, term, purpose, home_ownership, verification_status, application_type) < 63)
SELECT grade, term, purpose, home_ownership, verification_status, application_type, p.n AS loans, p.b AS bad_loans,
       (p.b / p.n) / (t.b / t.n) AS lift, p.hn AS held_out_loans,
       CASE WHEN p.hn > 0 AND t.hb > 0 THEN (p.hb / p.hn) / (t.hb / t.hn) END AS held_out_lift
FROM p, t WHERE p.n * 100 >= t.n AND p.n > 0 AND p.b * t.n > t.b * p.n
"""

LENDING_CATALOG_SETUP_SQL = """
SELECT 'lending_loan_tmp' AS database_name, 'customer_details' AS table_name, false AS is_current, false AS is_external,
       count(*) AS row_count FROM borrowers
UNION ALL SELECT 'lending_loan_dev', 'customer_details_temp', true, false, count(*) FROM borrowers
UNION ALL SELECT 'lending_loan_tmp', 'customer_details_external1', false, true, count(*) FROM borrowers
UNION ALL SELECT 'lending_loan_tmp', 'customer_genz', false, false, count(*) FROM borrowers WHERE age BETWEEN 18 AND 45
"""
