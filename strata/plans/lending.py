"""Lending pipeline: raw customer, loan and account files -> cleaned layer.

Cleaning keeps every delivered row (the cleaned layer is append-only),
renames columns, stamps the load time and adds a SHA-256 surrogate key.
Each job keeps its own order of steps, because the order decides what a
missing value does to the key:

* customers: key on member, age and state; a NULL part gives a NULL key.
* loans: strip units, key on loan, member and amount, *then* fill missing
  text with 'None', so a NULL part gives the key 'None'.
* accounts: normalise employment length, fill missing text with '', *then*
  key on account, member and loan, so a missing member still gives a key.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import run_timestamp
from strata.functions.text import fill_null_strings, number_in_text, recode_values, strip_units, surrogate_key
from strata.layout import Layout
from strata.operators import catalog
from strata.operators.relational import count_if
from strata.session import ensure_checkpoint_dir
from strata.sources import feeds
from strata.sources.readers import read_feed, read_parquet

# Exact recodes of employment length before unit stripping.
EMPLOYMENT_LENGTH_RECODES = {"n/a": "null", "< 1 year": "1", "10+ years": "10"}
# Units removed from employment length, in this order.
EMPLOYMENT_LENGTH_UNITS = ("years", "year")
# Loan statuses counted as open.
OPEN_LOAN_STATUSES = ("Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)")
# Loan statuses counted as charged off.
CHARGED_OFF_STATUSES = ("Charged Off", "Default")
FULLY_PAID = "Fully Paid"

CUSTOMER_COLUMNS = [
    "customer_key", "ingest_date", "customer_id", "member_id", "first_name", "last_name",
    "premium_status", "age", "state", "country",
]
LOAN_COLUMNS = [
    "loan_key", "ingest_date", "loan_id", "member_id", "account_id", "loan_amount",
    "funded_amount", "term", "interest", "installment", "issue_date", "loan_status", "purpose",
    "title", "disbursement_method",
]
ACCOUNT_COLUMNS = [
    "account_key", "ingest_date", "account_id", "member_id", "loan_id", "grade", "sub_grade",
    "employee_designation", "employee_experience", "home_ownership", "annual_income",
    "verification_status", "total_high_credit_limit", "application_type",
    "annual_income_joint", "verification_status_joint",
]


def normalize_employment_length(col="emp_length") -> Column:
    """'n/a' -> 'null', '< 1 year' -> '1', '10+ years' -> '10', then every
    'years' and then every 'year' removed; nothing trimmed, NULL stays."""
    return strip_units(recode_values(col, EMPLOYMENT_LENGTH_RECODES), EMPLOYMENT_LENGTH_UNITS)


def clean_customers(raw: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    renamed = raw.withColumnsRenamed({
        "cust_id": "customer_id", "mem_id": "member_id", "fst_name": "first_name",
        "lst_name": "last_name", "prm_status": "premium_status",
    })
    return renamed.select(
        surrogate_key("member_id", "age", "state").alias("customer_key"),
        run_timestamp(now).alias("ingest_date"),
        *CUSTOMER_COLUMNS[2:],
    )


def clean_loans(raw: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    stripped = raw.withColumns({
        "term": strip_units("term", ["months"]),
        "interest": strip_units("interest", ["%"]),
    }).withColumnsRenamed({
        "mem_id": "member_id", "acc_id": "account_id", "loan_amt": "loan_amount",
        "fnd_amt": "funded_amount",
    })
    keyed = stripped.select(
        surrogate_key("loan_id", "member_id", "loan_amount").alias("loan_key"),
        run_timestamp(now).alias("ingest_date"),
        *LOAN_COLUMNS[2:],
    )
    return fill_null_strings(keyed, "None")


def clean_accounts(raw: DataFrame, now: _dt.datetime | None = None) -> DataFrame:
    renamed = raw.withColumn("emp_length", normalize_employment_length("emp_length")).withColumnsRenamed({
        "acc_id": "account_id", "mem_id": "member_id", "emp_title": "employee_designation",
        "emp_length": "employee_experience", "annual_inc": "annual_income",
        "tot_hi_cred_lim": "total_high_credit_limit", "annual_inc_joint": "annual_income_joint",
    })
    filled = fill_null_strings(renamed, "")
    return filled.select(
        surrogate_key("account_id", "member_id", "loan_id").alias("account_key"),
        run_timestamp(now).alias("ingest_date"),
        *ACCOUNT_COLUMNS[2:],
    )


CLEANERS = {
    "customer_details": (feeds.BORROWERS, clean_customers),
    "loan_details": (feeds.LOANS, clean_loans),
    "account_details": (feeds.LOAN_ACCOUNTS, clean_accounts),
}


def run_cleaning(spark: SparkSession, layout: Layout, table: str,
                 now: _dt.datetime | None = None, delivery_id: str | None = None) -> int:
    """Read one raw lending file with its declared schema, clean it and add
    it to the cleaned layer. Returns the rows that the load holds.

    Every load is a partition of its own, named by ``delivery_id``. Loading
    the same delivery again replaces its partition; without an id each run
    gets a new one, which makes it an append."""
    feed, cleaner = CLEANERS[table]
    delivery_id = delivery_id or f"run-{uuid.uuid4().hex}"
    cleaned = cleaner(read_feed(spark, layout.raw, feed), now).withColumn("delivery_id", F.lit(delivery_id))
    out = layout.cleaned_path(table)
    (cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery_id").parquet(out))
    return spark.read.schema(cleaned.schema).parquet(out).where(F.col("delivery_id") == delivery_id).count()


def cleaned_table(spark: SparkSession, layout: Layout, table: str) -> DataFrame:
    """All rows of a cleaned table, whichever load they came in."""
    return read_parquet(spark, layout.cleaned_path(table)).drop("delivery_id")


def clean_lending_all(spark: SparkSession, layout: Layout,
                      now: _dt.datetime | None = None) -> DataFrame:
    """Clean customers, loans and accounts in that order; any failure fails
    the run. Returns the rows each job appended."""
    counts = [(table, run_cleaning(spark, layout, table, now)) for table in CLEANERS]
    return spark.createDataFrame(counts, "table_name STRING, rows_appended BIGINT")


def load_lending_delivery(spark: SparkSession, layout: Layout, delivery_id: str,
                          now: _dt.datetime | None = None) -> DataFrame:
    """Restartable lending load: a run replaces its own delivery's partition
    of each cleaned table, so a run stopped part-way and started again leaves
    each delivered row exactly once, and other loads are untouched.

    Returns, per cleaned table, the rows it holds for the delivery."""
    counts = [(table, run_cleaning(spark, layout, table, now, delivery_id)) for table in CLEANERS]
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def build_loan_book(spark: SparkSession, layout: Layout, database: str) -> DataFrame:
    """Join the cleaned tables into ``<database>.loan_book``, one row per
    loan with its account and customer. Loans lacking either are kept in
    ``<database>.loan_book_quarantine`` with the reason.

    The cleaned files are declared as typed tables first. Of customers who
    share a member id, the one with the smallest customer id is taken."""
    cleaned = {}
    for table in CLEANERS:
        path = layout.cleaned_path(table)
        columns = ", ".join(f"`{c}` {t}" for c, t in read_parquet(spark, path).dtypes)
        catalog.register_file_table(spark, f"{database}.{table}", columns, path, "parquet",
                                    partitioned_by=["delivery_id"])
        cleaned[table] = spark.table(f"{database}.{table}").drop("ingest_date", "delivery_id")
    accounts = cleaned["account_details"].dropDuplicates(["account_id"]).select(
        "account_id", F.struct("grade", "employee_experience", "annual_income").alias("account"))
    customers = cleaned["customer_details"].groupBy("member_id").agg(
        F.min_by(F.struct("customer_id", "premium_status", "age", "state"), "customer_id").alias("customer"))
    reason = F.when(F.col("account").isNull(), "no_account").when(F.col("customer").isNull(), "no_customer")
    ensure_checkpoint_dir(spark)
    joined = (
        cleaned["loan_details"].dropDuplicates(["loan_id"])
        .join(accounts, "account_id", "left").join(customers, "member_id", "left")
        .withColumn("reason", reason).checkpoint()
    )
    catalog.replace_table_as(joined.where("reason IS NULL").select(
        "loan_id", "member_id", "account_id", "customer.customer_id", "loan_amount", "funded_amount", "term",
        "interest", "issue_date", "loan_status", "account.*", "customer.premium_status", "customer.age",
        "customer.state"), f"{database}.loan_book")
    catalog.replace_table_as(joined.where("reason IS NOT NULL").select(*LOAN_COLUMNS[2:], "reason"),
                             f"{database}.loan_book_quarantine")
    return spark.table(f"{database}.loan_book")


# ---------------------------------------------------------------------------
# Lending reports
# ---------------------------------------------------------------------------


def loans_once(loans: DataFrame) -> DataFrame:
    """Loans once per loan id (repeats are exact copies)."""
    return loans.dropDuplicates(["loan_id"])


def accounts_once(accounts: DataFrame) -> DataFrame:
    return accounts.dropDuplicates(["acc_id"])


def term_months(col="term") -> Column:
    """'36 months' or ' 60 months' as the integer 36 or 60."""
    return F.trim(F.regexp_replace(col, "months", "")).try_cast("int")


def interest_rate(col="interest") -> Column:
    """'12.75%' as 12.75; NULL, 'null' or unreadable text gives NULL."""
    return number_in_text(F.regexp_replace(col, "%", ""))


def member_loan_portfolio(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    per_member = loans_once(loans).groupBy("mem_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amt").alias("total_loan_amount"),
        F.min("issue_date").alias("first_issue_date"),
        F.max("issue_date").alias("last_issue_date"),
        count_if(F.col("loan_status").isin(list(OPEN_LOAN_STATUSES))).alias("open_loans"),
    )
    home = borrowers.groupBy("mem_id").agg(F.min("state").alias("state"))
    return per_member.join(home, "mem_id", "left")


def loans_with_accounts(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    return loans_once(loans).join(
        accounts_once(accounts).drop("mem_id", "acc_id"), "loan_id", "inner"
    )


def loan_status_by_grade(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    joined = loans_with_accounts(loans, accounts)
    counted = joined.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"),
        count_if(F.col("loan_status") == FULLY_PAID).alias("fully_paid"),
        count_if(F.col("loan_status").isin(list(CHARGED_OFF_STATUSES))).alias("charged_off"),
    )
    decided = F.col("charged_off") + F.col("fully_paid")
    return counted.withColumn(
        "charged_off_rate",
        F.when(decided > 0, F.col("charged_off").cast("double") / decided),
    )


def loan_rate_by_grade_term(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    joined = loans_with_accounts(loans, accounts).select(
        "sub_grade", term_months("term").alias("term_months"), interest_rate("interest").alias("rate")
    )
    return joined.groupBy("sub_grade", "term_months").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.avg("rate").alias("mean_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )


def loans_term_or_rate(cleaned_loans: DataFrame) -> DataFrame:
    """Cleaned loans with a 36-month term or a rate above 10, comparing the
    text as numbers; text that is not a number never matches."""
    term = number_in_text(F.col("term"))
    rate = number_in_text(F.col("interest"))
    return cleaned_loans.where((term == 36) | (rate > 10.0)).select("loan_id", "term", "interest")


def loans_with_null_text(loans: DataFrame, col: str = "interest", text: str = "null") -> DataFrame:
    return loans.where(F.col(col) == F.lit(text)).select("loan_id", col)


def accounts_missing_credit_limit(cleaned_accounts: DataFrame) -> DataFrame:
    return cleaned_accounts.where(F.col("total_high_credit_limit").isNull()).select(
        "account_id", "account_key"
    )


def employment_length_values(accounts: DataFrame) -> DataFrame:
    """Each distinct raw employment length with its cleaned form (after the
    empty-text fill, so NULL gives '')."""
    return accounts.select("emp_length").distinct().select(
        "emp_length", F.coalesce(normalize_employment_length("emp_length"), F.lit("")).alias("cleaned_value")
    )


def customers_aged(cleaned_customers: DataFrame, lo: int = 18, hi: int = 45) -> DataFrame:
    return cleaned_customers.where(F.col("age").between(lo, hi))


def customer_key_collisions(cleaned_customers: DataFrame) -> DataFrame:
    """Customer keys shared by different (member, age, state) combinations.

    The key joins its parts with no separator, so 'M1' + 23 and 'M12' + 3
    hash alike. One row per colliding key with the number of different
    combinations behind it; the aggregation is partial, so a key held by
    many rows costs no skew."""
    parts = cleaned_customers.where(F.col("customer_key").isNotNull()).select(
        "customer_key", "member_id", "age", "state"
    ).distinct()
    return parts.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("combinations")
    ).where(F.col("combinations") > 1)


def _terms() -> list[Column]:
    """What a loan's balance follows from: funded, installment, months and monthly rate."""
    return [F.col("fnd_amt").cast("double").alias("funded"), F.col("installment").cast("double").alias("installment"),
            term_months("term").alias("months"), (interest_rate("interest") / 1200).alias("rate")]


def _balance_after(payments: Column) -> Column:
    """A loan's balance after a number of full installments, from its terms; below 0 if fewer were enough."""
    growth = F.expm1(payments * F.log1p("rate"))
    annuity = F.when(F.col("rate") == 0, payments.cast("double")).otherwise(growth / F.col("rate"))
    return F.col("funded") * (growth + 1) - F.col("installment") * annuity


def repayment_schedule(loans: DataFrame) -> DataFrame:
    """Interest and principal falling due per calendar month over all loans.

    A loan pays its installment every month after its issue month; the last
    payment clears what is left, and payments end once the balance is under
    half a cent. Loans whose term or rate cannot be read are not scheduled.

    The balance after k payments has a closed form, so every payment is
    computed on its own and sums combine before the shuffle by month."""
    terms = loans_once(loans.select("loan_id", "fnd_amt", "installment", "issue_date", "term", "interest")).select(
        "issue_date", *_terms()).where("months >= 1 AND rate IS NOT NULL")
    payments = terms.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("months"))))
    due = payments.withColumn("balance", _balance_after(F.col("k") - 1)).where("balance >= 0.005").withColumn(
        "interest", F.col("balance") * F.col("rate"))
    owed = F.col("balance") + F.col("interest")
    payment = F.when(F.col("k") == F.col("months"), owed).otherwise(F.least("installment", owed))
    return due.groupBy(F.add_months(F.trunc("issue_date", "month"), F.col("k")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("loans_due"),
        F.sum("interest").alias("interest_due"),
        F.sum(payment - F.col("interest")).alias("principal_due"),
    )


def loss_reserve(loans: DataFrame, accounts: DataFrame, date: _dt.date | None = None) -> DataFrame:
    """What is still owed on open loans per credit grade on a date (by default the latest issue date), times the grade's
    charge-off rate.

    A loan owes what the payments due up to the end of that month leave of it; one whose term or rate can't be read owes all.
    Loans without an account form a group of their own, which has no rate."""
    if date is None:
        date = loans.agg(F.max("issue_date")).first()[0]
    open_loans = loans_once(loans).where(
        (F.col("issue_date") <= F.lit(date)) & F.col("loan_status").isin(list(OPEN_LOAN_STATUSES)))
    due = F.months_between(F.trunc(F.lit(date).cast("date"), "month"), F.trunc("issue_date", "month")).cast("int")
    scheduled = (F.col("months") >= 1) & F.col("rate").isNotNull()
    left = F.when(~F.coalesce(scheduled, F.lit(False)), F.col("funded")).when(F.col("due") >= F.col("months"), 0.0).otherwise(
        F.greatest(_balance_after(F.col("due")), F.lit(0.0)))
    grades = accounts_once(accounts).select("acc_id", "grade")
    owed = open_loans.select("acc_id", due.alias("due"), *_terms()).join(grades, "acc_id", "left").groupBy("grade").agg(
        F.count(F.lit(1)).alias("open_loans"), F.sum(left).alias("outstanding"))
    rates = loan_status_by_grade(loans, accounts).select("grade", "charged_off_rate")
    return owed.join(rates, "grade", "left").withColumn("reserve", F.col("outstanding") * F.col("charged_off_rate"))


PATTERN_COLUMNS = ("grade", "term", "purpose", "home_ownership", "verification_status", "application_type")


def default_patterns(loans: DataFrame, accounts: DataFrame, held_out_year: int = 2015, least_percent: int = 1) -> DataFrame:
    """Combinations of loan attributes that go with charge-offs, each checked on the loans of a year left out of the search.

    Loans are counted once per combination of all attributes; the counts of every smaller combination are sums of those, so the
    search costs one pass however many loans there are. A missing value is never part of a pattern."""
    bad = F.col("loan_status").isin(list(CHARGED_OFF_STATUSES))
    held_out = F.coalesce(F.year("issue_date") == held_out_year, F.lit(False))
    decided = loans_once(loans).where(bad | (F.col("loan_status") == FULLY_PAID)).join(
        accounts_once(accounts).drop("mem_id", "loan_id"), "acc_id")
    term = F.regexp_replace("term", r"^\s+|\s+$", "")
    full = decided.withColumn("term", term).groupBy(*PATTERN_COLUMNS).agg(
        count_if(~held_out).alias("loans"), count_if(~held_out & bad).alias("bad_loans"),
        count_if(held_out).alias("held_out_loans"), count_if(held_out & bad).alias("held_out_bad"))
    counts = ("loans", "bad_loans", "held_out_loans", "held_out_bad")
    total = full.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts)).first()
    in_pattern = [F.grouping(c) == 0 for c in PATTERN_COLUMNS]
    whole = F.lit(True)
    for name, chosen in zip(PATTERN_COLUMNS, in_pattern):
        whole = whole & (~chosen | F.col(name).isNotNull())
    found = full.cube(*PATTERN_COLUMNS).agg(*(F.sum(c).alias(c) for c in counts), whole.alias("whole"), F.grouping_id().alias("left_out"))
    common = found.where(F.col("whole") & (F.col("left_out") < 2 ** len(PATTERN_COLUMNS) - 1)
                         & (F.col("loans") * 100 >= total.loans * least_percent) & (F.col("loans") > 0)
                         & (F.col("bad_loans") * total.loans > total.bad_loans * F.col("loans")))

    def lift(bad_count: str, count: str) -> Column:
        share = total[bad_count] / total[count] if total[count] else 0
        return F.when(F.col(count) > 0, F.col(bad_count) / F.col(count) / F.lit(share)) if share else F.lit(None).cast("double")

    return common.select(*PATTERN_COLUMNS, "loans", "bad_loans", lift("bad_loans", "loans").alias("lift"),
                         "held_out_loans", lift("held_out_bad", "held_out_loans").alias("held_out_lift"))


def set_up_catalog(spark: SparkSession, customers: DataFrame, layout: Layout) -> DataFrame:
    """Sets up the lending databases with their customer tables and lists what they hold.

    Tables of the same names are replaced. The current database of the session is the same afterwards as before."""
    work, final = "lending_loan_tmp", "lending_loan_dev"
    catalog.create_database(spark, work, layout.cleaned_path(work))
    catalog.create_database(spark, final, layout.cleaned_path(final))
    catalog.replace_table_as(customers, f"{work}.customer_details")
    catalog.replace_table_as(customers, f"{final}.customer_details_temp")
    columns = ", ".join(f"`{name}` {kind}" for name, kind in customers.dtypes)
    catalog.drop_table(spark, f"{work}.customer_details_external1")
    catalog.create_parquet_table(spark, f"{work}.customer_details_external1", columns,
                                 layout.cleaned_path("customer_details_external1"))
    catalog.insert_select(spark.table(f"{final}.customer_details_temp"), f"{work}.customer_details_external1")
    catalog.replace_table_as(customers_aged(spark.table(f"{work}.customer_details")), f"{work}.customer_genz")

    before = catalog.current_database(spark)
    current, listed = catalog.use_database(spark, final), []
    for database in (row[0] for row in catalog.list_databases(spark).collect()):
        if database in (work, final):
            for row in catalog.list_tables(spark, database).collect():
                name = f"{database}.{row.tableName}"
                external = catalog.table_details(spark, name)["Type"] == "EXTERNAL"
                listed.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(database).alias("database_name"), F.lit(row.tableName).alias("table_name"),
                    F.lit(database == current).alias("is_current"), F.lit(external).alias("is_external"), "row_count"))
    catalog.use_database(spark, before)
    return reduce(DataFrame.union, listed)
