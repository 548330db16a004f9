"""A default model over the loan tables that scores every applicant without having seen their outcome."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.credit import GENDER, INCOME_TYPE, TARGET, customer_bureau_summary, customer_payment_delay
from ledgerlens.sources.tables import written

FOLDS = 5
CATEGORY_SLOTS = 16  # yes-or-no features that the values of a text column are hashed into


def applicant_features(app: DataFrame, prev: DataFrame, bureau: DataFrame, inst: DataFrame) -> DataFrame:
    """One row per applicant: ``customer_id, TARGET, features``, an array of numbers without nulls.

    Each child table is summed up per customer before it is joined. Amounts and
    counts are heavy-tailed and enter by their logarithm. A missing value is zero, with a
    feature of its own that says so.
    """
    loans = prev.groupBy("customer_id").agg(
        F.count("*").alias("loans"), F.count_if(F.col("status") == "Approved").alias("approved"),
        F.count_if(F.col("status") == "Refused").alias("refused"), F.sum("credit_amount").alias("borrowed"))
    joined = (app.select("customer_id", TARGET, GENDER, INCOME_TYPE, "credit_amount")
              .join(loans, "customer_id", "left").join(customer_bureau_summary(bureau), "customer_id", "left")
              .join(customer_payment_delay(inst), "customer_id", "left"))

    def log(name: str) -> Column:
        return F.log1p(F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0)))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))

    numbers = [log(c) for c in ("credit_amount", "loans", "borrowed", "bureau_credits", "active_credits", "active_last_2y",
                                "total_prolongations", "avg_days_late", "max_days_late", "installment_rows")]
    numbers += [share("approved", "loans"), share("refused", "loans"), share("paid_rows", "installment_rows"),
                F.coalesce(F.col("avg_signed_delay"), F.lit(0.0)) / 30]
    numbers += [F.col(c).isNull().cast("double") for c in ("credit_amount", "loans", "bureau_credits", "installment_rows", "avg_days_late")]
    numbers += [F.coalesce((F.pmod(F.xxhash64(name), F.lit(CATEGORY_SLOTS)) == slot).cast("double"), F.lit(0.0))
                for name in (GENDER, INCOME_TYPE) for slot in range(CATEGORY_SLOTS)]
    return joined.select("customer_id", TARGET, F.array(*numbers).alias("features"))


def _fit(rows: DataFrame) -> tuple[float, list[float]]:
    """Intercept and coefficients of a logistic regression; even odds if there is nothing to learn from."""
    share = rows.agg(F.avg(TARGET)).first()[0]
    width = rows.select(F.size("features")).first()
    if share is None or share in (0.0, 1.0):
        return (0.0 if share is None else math.copysign(20.0, share - 0.5)), [0.0] * (width[0] if width else 1)
    vectors = rows.select(F.col(TARGET).cast("double").alias("label"), array_to_vector("features").alias("features"))
    # The penalty leaves out the intercept, so the mean probability stays the share of defaults.
    model = LogisticRegression(maxIter=50, regParam=0.001).fit(vectors)
    return float(model.intercept), [float(c) for c in model.coefficients]


def default_risk_scores(app: DataFrame, prev: DataFrame, bureau: DataFrame, inst: DataFrame) -> DataFrame:
    """The probability of default of every applicant: ``customer_id, TARGET, default_probability``.

    Applicants are dealt into ``FOLDS`` parts by a hash of their id. Each part is scored by a
    logistic regression trained on the others, so no score depends on the
    applicant's own outcome. Only the models' coefficients pass through the driver.
    """
    part = F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)).cast("int")
    rows = written(applicant_features(app, prev, bureau, inst).withColumn("part", part), "applicant-features")
    models = [_fit(rows.where(F.col("part") != k)) for k in range(FOLDS)]
    weights = F.get(F.lit([coefficients for _, coefficients in models]), F.col("part"))
    start = F.get(F.lit([intercept for intercept, _ in models]), F.col("part"))
    score = F.aggregate(F.zip_with("features", weights, lambda x, w: x * w), start, lambda total, x: total + x)
    return rows.select("customer_id", TARGET, (1 / (1 + F.exp(-score))).alias("default_probability"))
