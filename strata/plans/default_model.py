"""Chance that a loan charges off, learned with Spark MLlib.

Loans (once per loan id) are joined to their accounts. Labels: 1 for
'Charged Off' or 'Default', 0 for 'Fully Paid'; other statuses are scored
but not labelled. Loans issued in the held-out year never enter training;
the area under the ROC curve on the held-out labelled loans is reported.

Training is distributed (logistic regression by L-BFGS over partitioned
data); categorical columns are indexed and one-hot encoded, numbers are
imputed with the training median, and every step runs on executors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.plans.lending import (
    CHARGED_OFF_STATUSES,
    FULLY_PAID,
    interest_rate,
    loans_with_accounts,
    normalize_employment_length,
    term_months,
)

log = logging.getLogger(__name__)

HELD_OUT_YEAR = 2015
CATEGORICAL = ["grade", "sub_grade", "home_ownership", "verification_status", "purpose",
               "application_type", "disbursement_method"]
NUMERIC = ["loan_amt", "fnd_amt", "installment", "term_months", "rate", "annual_inc",
           "tot_hi_cred_lim", "emp_years", "loan_to_income"]


@dataclass
class ScoredLoans:
    scores: DataFrame
    held_out_auc: float | None
    held_out_positives: int
    held_out_negatives: int


def loan_features(loans: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per joined loan with its label (NULL when unlabelled),
    training flag and feature columns. Ids and the status are not
    features."""
    j = loans_with_accounts(loans, accounts)
    label = (
        F.when(F.col("loan_status").isin(list(CHARGED_OFF_STATUSES)), F.lit(1.0))
        .when(F.col("loan_status") == FULLY_PAID, F.lit(0.0))
    )
    held_out = F.year("issue_date") == HELD_OUT_YEAR
    emp = F.trim(normalize_employment_length("emp_length")).try_cast("double")
    return j.select(
        "loan_id",
        label.alias("label"),
        (label.isNotNull() & ~F.coalesce(held_out, F.lit(False))).alias("in_training"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL],
        F.col("loan_amt").cast("double").alias("loan_amt"),
        F.col("fnd_amt").cast("double").alias("fnd_amt"),
        F.col("installment").cast("double").alias("installment"),
        term_months("term").cast("double").alias("term_months"),
        interest_rate("interest").alias("rate"),
        F.col("annual_inc").cast("double").alias("annual_inc"),
        F.col("tot_hi_cred_lim").cast("double").alias("tot_hi_cred_lim"),
        emp.alias("emp_years"),
        (F.col("loan_amt") / F.when(F.col("annual_inc") > 0, F.col("annual_inc"))).alias("loan_to_income"),
    )


def _pipeline(numeric: list[str]) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    imputed = [f"{c}_imp" for c in numeric]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="numeric_raw", handleInvalid="keep"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True),
        VectorAssembler(inputCols=encoded + ["numeric"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           elasticNetParam=0.0),
    ])


def score_loans(loans: DataFrame, accounts: DataFrame) -> ScoredLoans:
    """Fit on labelled loans outside the held-out year, score every joined
    loan, and measure the held-out ROC area. A number that no training row
    has is left out."""
    features = loan_features(loans, accounts).cache()
    try:
        training = features.where(F.col("in_training"))
        known = training.agg(*(F.count(c).alias(c) for c in NUMERIC)).first()
        model = _pipeline([c for c in NUMERIC if known[c]]).fit(training)
        scored = model.transform(features).select(
            "loan_id", "label", "held_out", "in_training",
            vector_to_array("probability")[1].alias("default_probability"),
        )
        held = scored.where(F.col("held_out") & F.col("label").isNotNull())
        stats = held.agg(
            F.count(F.when(F.col("label") == 1.0, 1)).alias("pos"),
            F.count(F.when(F.col("label") == 0.0, 1)).alias("neg"),
        ).first()
        auc = None
        if stats["pos"] and stats["neg"]:
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="default_probability", labelCol="label", metricName="areaUnderROC"
            ).evaluate(held)
        log.info("held-out ROC area %s over %s charged-off and %s paid loans",
                 auc, stats["pos"], stats["neg"])
        return ScoredLoans(
            scores=scored.select("loan_id", "default_probability", "in_training"),
            held_out_auc=auc,
            held_out_positives=stats["pos"],
            held_out_negatives=stats["neg"],
        )
    finally:
        features.unpersist()
