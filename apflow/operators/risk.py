"""Rejection risk of open invoices, learned from settled ones.

Settled invoices (status paid in full, rejected or exception, spelling
variants included) train a logistic regression that predicts ending
rejected or in exception.  Features are things known while an invoice is
open: the match status, vendor, paying organisation, accounting profile,
whether a purchase order is cited, the size and sign of the total, the days
from invoice date to receipt, and the invoice month.  Open invoices
(pending, approved, on hold) are then scored.  Everything runs in Spark ML:
categories are hashed into a fixed number of features, so no list of
vendors passes through the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apflow.functions.dates import lag_days, parse_date
from apflow.functions.status import canonical_status
from apflow.functions.text import normal_form

CATEGORIES: tuple[str, ...] = ("invoicematchstatusdesc", "invoicevendorname", "payingorg", "distributionprofile")
NUMERIC: tuple[str, ...] = ("log_total", "is_credit", "has_po", "log_lag", "lag_missing", "month_f", "not_finite")
#: Features that the categories share.
HASHED_FEATURES = 1 << 14
OPEN_STATUSES: tuple[str, ...] = ("pending", "approved", "on hold")


def risk_features(typed: DataFrame) -> DataFrame:
    """Typed invoices with the model's inputs and, for settled rows, the label."""
    settled_as = canonical_status(F.col("invoicestatusdesc"))
    invoiced = parse_date(F.col("invoicedate"))
    lag = lag_days(parse_date(F.col("invoicerecvddate")), invoiced)
    total = F.col("invoicetotal")
    finite = ~F.isnan(total) & (F.abs(total) < float("inf"))
    return typed.select(
        "*",
        F.when(settled_as.isin("Rejected", "Exception"), 1.0).when(settled_as == "Paid-in-Full", 0.0).alias("label"),
        normal_form(F.col("invoicestatusdesc")).isin(*OPEN_STATUSES).alias("is_open"),
        F.coalesce(F.log1p(F.abs(F.when(finite, total))), F.lit(0.0)).alias("log_total"),
        F.when(~finite, 1.0).otherwise(0.0).alias("not_finite"),
        F.when(total < 0, 1.0).otherwise(0.0).alias("is_credit"),
        F.when(F.col("pono").isNotNull() & (normal_form(F.col("pono")) != "n/a"), 1.0).otherwise(0.0).alias("has_po"),
        F.coalesce(F.signum(lag) * F.log1p(F.abs(lag)), F.lit(0.0)).alias("log_lag"),
        F.when(lag.isNull(), 1.0).otherwise(0.0).alias("lag_missing"),
        F.coalesce(F.month(invoiced).cast("double"), F.lit(0.0)).alias("month_f"),
    )


def risk_pipeline(reg_param: float = 0.01, max_iter: int = 50) -> Pipeline:
    hasher = FeatureHasher(inputCols=list(CATEGORIES), outputCol="categories", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=["categories", *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[hasher, assembler, model])


def train_risk_model(typed: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the model on settled invoices."""
    settled = risk_features(typed).where(F.col("label").isNotNull())
    return risk_pipeline(reg_param).fit(settled)


def holdout_auc(typed: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> float:
    """Area under the ROC curve on settled invoices held out from training."""
    settled = risk_features(typed).where(F.col("label").isNotNull())
    train, test = settled.randomSplit([1 - test_fraction, test_fraction], seed)
    model = risk_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))


def score_open_invoices(typed: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Open invoices with ``rejection_risk``, the predicted chance of ending rejected or in exception."""
    model = model or train_risk_model(typed)
    open_rows = risk_features(typed).where(F.col("is_open"))
    scored = model.transform(open_rows)
    return scored.select(
        "invoiceno",
        "invoicevendorname",
        "invoicestatusdesc",
        "invoicetotal",
        "invoicematchstatusdesc",
        vector_to_array(F.col("probability")).getItem(1).alias("rejection_risk"),
    )
