"""Credit-risk analytics over the four loan tables.

Child tables (earlier applications, bureau credits, installments) are always
aggregated to one row per customer *before* they are joined, so two child
tables never multiply each other's rows and each join moves one row per
customer instead of one per child row. Every per-customer aggregate is
hash-partitioned by ``customer_id``, so chains of joins on that key reuse the
partitioning instead of shuffling again.

Rounding of reported rates follows SQL's half-away-from-zero rule and is
applied to exact values: integer arithmetic for rates, decimal for means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.quantile import exact_quantiles
from ledgerlens.operators.ranges import add_total_before

GENDER, INCOME_TYPE, TARGET = "CODE_GENDER", "NAME_INCOME_TYPE", "TARGET"
TWO_YEARS_DAYS = 730


def _pct_rounded_2(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to 2 decimals, half away from zero, from exact integers."""
    hundredths = F.floor((part.cast("long") * 20000 + whole) / (whole * 2))
    return hundredths.cast("double") / 100


def _pct(part: Column, whole: Column) -> Column:
    return F.lit(100.0) * part.cast("double") / whole.cast("double")


def default_rate_by_segment(app: DataFrame) -> DataFrame:
    """Applicants, default rate (%) and mean requested credit per gender and income type."""
    seg = app.groupBy(GENDER, INCOME_TYPE).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col(TARGET) == 1).alias("defaults"),
        F.sum("credit_amount").alias("credit_sum"),
        F.count("credit_amount").alias("credit_n"),
    )
    mean = F.col("credit_sum") / F.col("credit_n").cast("decimal(20,0)")
    return seg.select(
        GENDER, INCOME_TYPE, "applicants",
        _pct_rounded_2(F.col("defaults"), F.col("applicants")).alias("default_rate_pct"),
        F.when(F.col("credit_n") > 0, F.round(mean, 0)).cast("double").alias("avg_credit"),
    ).orderBy(F.col("default_rate_pct").desc(), F.col(GENDER).asc(), F.col(INCOME_TYPE).asc())


def approval_rate_by(app: DataFrame, prev: DataFrame, key: str) -> DataFrame:
    """Per value of an applicant column: applicants with earlier applications, those
    applications, and the share approved (over applications, not customers).

    Earlier applications are counted per customer first, so the join moves one
    row per customer and the final grouping sees one row per customer.
    """
    per_customer = prev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "Approved").alias("approved"))
    joined = per_customer.join(app.select("customer_id", key), "customer_id")
    return joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("customers_with_previous"),
        F.sum("n").alias("previous_applications"),
        F.sum("approved").alias("approved"),
    ).select(key, "customers_with_previous", "previous_applications",
             _pct(F.col("approved"), F.col("previous_applications")).alias("approval_rate_pct"))


def approval_rate_by_gender(app: DataFrame, prev: DataFrame) -> DataFrame:
    """Applicants with earlier applications per gender and the share of those applications approved."""
    return approval_rate_by(app, prev, GENDER)


def approval_rate_by_income_type(app: DataFrame, prev: DataFrame) -> DataFrame:
    """The same view per income type, to compare approval with the segment default rates."""
    return approval_rate_by(app, prev, INCOME_TYPE)


def top_previous_credit(app: DataFrame, prev: DataFrame, n: int = 5) -> DataFrame:
    """Per gender, the ``n`` applicants with the largest total earlier credit.

    ``row_number() <= n`` lets Spark insert a per-task ``WindowGroupLimit``
    before the shuffle, so only ``n`` rows per gender and task move even
    though there are only a few genders.
    """
    totals = prev.groupBy("customer_id").agg(F.sum("credit_amount").alias("total_prev_credit")).where(
        F.col("total_prev_credit").isNotNull())
    ranked = totals.join(app.select("customer_id", GENDER), "customer_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy(GENDER).orderBy(
            F.col("total_prev_credit").desc(), F.col("customer_id").asc())))
    return ranked.where(F.col("rank") <= n).select(
        GENDER, F.col("rank").cast("int"), "customer_id", "total_prev_credit")


def days_late(inst: DataFrame, clip_early: bool = True) -> DataFrame:
    """Paid installment rows with their delay in days; early payments count 0 when clipped.

    Unpaid rows are dropped first: ``greatest(NULL, 0)`` would give 0.
    """
    delay = F.col("paid_day") - F.col("due_day")
    if clip_early:
        delay = F.greatest(delay, F.lit(0))
    return inst.where(F.col("paid_day").isNotNull()).select("customer_id", delay.alias("days_late"))


def customer_mean_delay(inst: DataFrame) -> DataFrame:
    """Mean clipped delay per customer over paid rows, repeats included."""
    return days_late(inst).groupBy("customer_id").agg(F.avg("days_late").alias("avg_payment_delay"))


def credit_quantile(app: DataFrame, q: float = 0.75, approx: bool = False,
                    accuracy: int = 100_000) -> DataFrame:
    """One row, column ``q``: the quantile of non-null credit amounts.

    Exact mode interpolates linearly between order statistics and works on
    value ranges in parallel (``exact_quantiles``). Approximate mode returns a
    value whose rank is within ``1/accuracy`` of ``q`` in one fixed-size pass.
    """
    credit = F.col("credit_amount")
    if not approx:
        return exact_quantiles(app, "credit_amount", [q]).select(F.col("q0").alias("q"))
    return app.where(credit.isNotNull()).agg(F.percentile_approx(credit, q, accuracy).cast("double").alias("q"))


def high_risk_late_payers(app: DataFrame, inst: DataFrame, q: float = 0.75, days: int = 30,
                          approx: bool = False) -> DataFrame:
    """Customers with credit above the ``q`` quantile and mean delay above ``days``, per gender.

    The quantile is one scalar row, broadcast to every task of the filter.
    """
    threshold = F.broadcast(credit_quantile(app, q, approx))
    selected = (
        app.crossJoin(threshold).where(F.col("credit_amount") > F.col("q"))
        .join(customer_mean_delay(inst), "customer_id")
        .where(F.col("avg_payment_delay") > days)
    )
    return selected.groupBy(GENDER).agg(
        F.count(F.lit(1)).alias("customers"),
        _pct(F.count_if(F.col(TARGET) == 1), F.count(F.lit(1))).alias("default_rate_pct"),
        F.avg("avg_payment_delay").alias("avg_days_late"),
    )


def customer_bureau_summary(bureau: DataFrame) -> DataFrame:
    """Per customer: credits at other lenders, active ones, active ones opened in 2 years, prolongations."""
    active = F.col("is_active")
    return bureau.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bureau_credits"),
        F.count_if(active).alias("active_credits"),
        F.count_if(active & (F.col("opened_days_ago") <= TWO_YEARS_DAYS)).alias("active_last_2y"),
        F.coalesce(F.sum("prolongations"), F.lit(0)).cast("long").alias("total_prolongations"),
    )


def customer_payment_delay(inst: DataFrame) -> DataFrame:
    """Per customer: rows, paid rows, mean and max clipped delay, mean signed delay."""
    paid = F.col("paid_day").isNotNull()
    signed = F.when(paid, F.col("paid_day") - F.col("due_day"))
    clipped = F.when(paid, F.greatest(F.col("paid_day") - F.col("due_day"), F.lit(0)))
    return inst.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("installment_rows"),
        F.count("paid_day").alias("paid_rows"),
        F.avg(clipped).alias("avg_days_late"),
        F.max(clipped).cast("int").alias("max_days_late"),
        F.avg(signed).alias("avg_signed_delay"),
    )


def instability_score(app: DataFrame, bureau: DataFrame, inst: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` defaulters by 2 * recent active credits + 5 * prolongations + 3 * mean delay."""
    bureau_agg = customer_bureau_summary(bureau).select("customer_id", "active_last_2y", "total_prolongations")
    scored = (
        app.where(F.col(TARGET) == 1).select("customer_id")
        .join(bureau_agg, "customer_id", "left")
        .join(customer_mean_delay(inst), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("active_last_2y", F.lit(0)).cast("long").alias("active_last_2y"),
            F.coalesce("total_prolongations", F.lit(0)).cast("long").alias("total_prolongations"),
            F.coalesce("avg_payment_delay", F.lit(0.0)).alias("avg_payment_delay"),
        )
        .withColumn("instability_score",
                    2.0 * F.col("active_last_2y") + 5.0 * F.col("total_prolongations")
                    + 3.0 * F.col("avg_payment_delay"))
    )
    top = scored.orderBy(F.col("instability_score").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("instability_score").desc(), F.col("customer_id").asc())).cast("int"))
    return ranked.select("customer_id", "rank", "active_last_2y", "total_prolongations",
                         "avg_payment_delay", "instability_score")


def customer_risk_features(app: DataFrame, prev: DataFrame, bureau: DataFrame, inst: DataFrame) -> DataFrame:
    """One wide feature row per applicant; each child table is aggregated on its own first."""
    prev_agg = prev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("prev_count"),
        F.count_if(F.col("status") == "Approved").alias("prev_approved"),
        F.sum("credit_amount").alias("prev_credit_total"),
    )
    bureau_agg = customer_bureau_summary(bureau).select("customer_id", "active_last_2y", "total_prolongations")
    return (
        app.select("customer_id", TARGET, GENDER, INCOME_TYPE, "credit_amount")
        .join(prev_agg, "customer_id", "left")
        .join(bureau_agg, "customer_id", "left")
        .join(customer_mean_delay(inst), "customer_id", "left")
        .select(
            "customer_id", TARGET, GENDER, INCOME_TYPE, "credit_amount",
            F.coalesce("prev_count", F.lit(0)).cast("long").alias("prev_count"),
            F.coalesce("prev_approved", F.lit(0)).cast("long").alias("prev_approved"),
            F.col("prev_credit_total").cast("decimal(24,2)").alias("prev_credit_total"),
            F.coalesce("active_last_2y", F.lit(0)).cast("long").alias("active_last_2y"),
            F.coalesce("total_prolongations", F.lit(0)).cast("long").alias("total_prolongations"),
            F.coalesce("avg_payment_delay", F.lit(0.0)).alias("avg_payment_delay"),
        )
    )


def settled_instalments(inst: DataFrame) -> DataFrame:
    """One row per instalment: its keys, ``due``, and ``day``, on which it was settled, null while it is open.

    An instalment is all its rows, exact repeats once; it is settled on the day its
    payments reach the amount due.
    """
    keys = ["customer_id", "prev_id", "installment_no"]
    rows = inst.select(*keys, "due_day", "paid_day", "amount_due", "amount_paid").distinct()
    whole = Window.partitionBy(*keys)
    paid = F.when(F.col("paid_day").isNotNull(), F.col("amount_paid"))
    # A day's total holds all payments of that day, as the frame ends with the day's last row.
    until = whole.orderBy(F.asc_nulls_last("paid_day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = rows.select(*keys, "due_day", "paid_day", F.max("amount_due").over(whole).alias("amount"), F.sum(paid).over(until).alias("paid"))
    settled_day = F.min(F.when(F.col("paid") >= F.col("amount"), F.col("paid_day")))
    return totals.groupBy(*keys).agg(F.min("due_day").alias("due"), settled_day.alias("day"))


def repayment_curve(app: DataFrame, inst: DataFrame) -> DataFrame:
    """How long instalments stay open after their due day, per outcome: a survival curve.

    Returns ``TARGET, days_late, at_risk, settled, still_open_share``, a row for each number of
    days after which an instalment was settled. Unpaid ones count as still open until
    day 0, the day of the current application, and leave the curve there, which is
    what keeps them from looking like good payers.

    Instalments are counted per customer and duration before they meet the applicants,
    and the curve itself has one row per day.
    """
    ends = settled_instalments(inst)
    lasted = F.greatest(F.coalesce("day", F.lit(0)) - F.col("due"), F.lit(0)).cast("int")
    counts = ends.groupBy("customer_id", lasted.alias("days_late")).agg(
        F.count("*").alias("ended"), F.count("day").alias("settled"))
    days = counts.join(app.select("customer_id", TARGET), "customer_id").groupBy(TARGET, "days_late").agg(
        F.sum("ended").alias("ended"), F.sum("settled").alias("settled"))
    later = Window.partitionBy(TARGET).orderBy(F.desc("days_late"))
    curve = days.withColumn("at_risk", F.sum("ended").over(later)).where("settled > 0")
    left = F.product(1 - F.col("settled") / F.col("at_risk")).over(Window.partitionBy(TARGET).orderBy("days_late"))
    return curve.select(TARGET, "days_late", "at_risk", "settled", left.alias("still_open_share"))


REVIEW_STEP = 30  # days between two reviews of the loan book


def arrears_roll_rates(inst: DataFrame) -> DataFrame:
    """How loans move between stages of lateness from one monthly review to the next.

    Returns ``from_stage, to_stage, loan_months, share_pct``. Reviews are on day 0, the day of the
    current application, and every 30 days before it. A loan takes part from its first
    due day until all its instalments are settled; then it is ``repaid``. Its stage
    is the age of its oldest instalment that is due and open.

    Loans and late instalments each list the reviews they touch, and one grouping takes the
    highest age, so no loan's instalments are compared with each other.
    """
    loan = ["customer_id", "prev_id"]
    ends = settled_instalments(inst)

    def reviews(first: Column, settled: Column) -> Column:
        """Review days from ``first`` on and before ``settled``; up to day 0 if that is null."""
        start = F.ceil(first / REVIEW_STEP) * REVIEW_STEP
        end = F.least(F.coalesce(F.floor((settled - 1) / REVIEW_STEP) * REVIEW_STEP, F.lit(0)), F.lit(0))
        return F.explode(F.when(start <= end, F.sequence(start, end, F.lit(REVIEW_STEP).cast("long")))).alias("day")

    whole = ends.groupBy(*loan).agg(F.min("due").alias("due"), F.when(F.count("day") == F.count("*"), F.max("day")).alias("day"))
    seen = whole.select(*loan, reviews(F.col("due"), F.col("day")), F.lit(None).cast("int").alias("due"))
    late = ends.select(*loan, reviews(F.col("due"), F.col("day")), "due")
    ages = seen.union(late).groupBy(*loan, "day").agg(F.coalesce(F.max(F.col("day") - F.col("due")), F.lit(0)).alias("age"))
    stage = F.when(F.col("age") == 0, "current").when(F.col("age") <= 30, "1-30").when(F.col("age") <= 60, "31-60").when(
        F.col("age") <= 90, "61-90").otherwise("over 90")
    stages = ages.select(*loan, "day", stage.alias("from_stage"))
    following = F.lead("from_stage", 1, "repaid").over(Window.partitionBy(*loan).orderBy("day"))
    moves = stages.withColumn("to_stage", following).where("day < 0").groupBy("from_stage", "to_stage").agg(
        F.count("*").alias("loan_months"))
    return moves.withColumn("share_pct", _pct(F.col("loan_months"), F.sum("loan_months").over(Window.partitionBy("from_stage"))))


RISK_FACTORS = ["credit_amount", "prev_count", "prev_approved", "prev_credit_total", "active_last_2y", "total_prolongations",
                "avg_payment_delay", "instability_score"]


def risk_factor_power(app: DataFrame, prev: DataFrame, bureau: DataFrame, inst: DataFrame) -> DataFrame:
    """How well each risk factor alone tells defaulters from other applicants.

    Returns ``feature, applicants, defaulters, auc`` for every factor. ``auc`` is the share of pairs
    of a defaulter and another applicant in which the defaulter has the larger value,
    equal values counting half: 0.5 means no power. It is null without such pairs.
    Applicants without a value are left out of that factor's row.

    Pairs are counted, not formed: each distinct value needs only the number of other
    applicants below it.
    """
    score = 2.0 * F.col("active_last_2y") + 5.0 * F.col("total_prolongations") + 3.0 * F.col("avg_payment_delay")
    features = customer_risk_features(app, prev, bureau, inst).withColumn("instability_score", score)
    # Six decimals, so that means that differ only by the order of summation are equal.
    listed = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.round(c, 6).cast("decimal(30,6)").alias("value"))
                                 for c in RISK_FACTORS]))
    values = features.select(TARGET, listed.alias("f")).select(TARGET, "f.*").where("value IS NOT NULL")
    counts = values.groupBy("feature", "value").agg(
        F.count("*").alias("applicants"), F.count_if(F.col(TARGET) == 1).alias("defaulters"), F.count_if(F.col(TARGET) == 0).alias("others"))
    ranked = add_total_before(counts, "others", "below", group="feature", order="value")
    won = F.sum(F.col("defaulters") * (F.col("below") + F.col("others") / 2))
    pairs = F.sum("defaulters").cast("double") * F.sum("others")
    power = ranked.groupBy("feature").agg(F.sum("applicants").alias("applicants"), F.sum("defaulters").alias("defaulters"),
                                          F.when(pairs > 0, won / pairs).alias("auc"))
    names = app.sparkSession.createDataFrame([(c,) for c in RISK_FACTORS], "feature string")
    return names.join(power, "feature", "left").na.fill(0, ["applicants", "defaulters"])
