"""Credit-risk queries over a store folder, the loan-table load and the review job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.plans import credit, default_model
from ledgerlens.plans.credit_sql import QUESTIONS
from ledgerlens.plans.quality import reconcile
from ledgerlens.session import fresh_subdir
from ledgerlens.sources.tables import read_files, read_query, read_table, table_path


def load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four loan tables under their declared schemas."""
    return {name: read_table(spark, data_dir, name, schema) for name, schema in schemas.CREDIT_TABLES.items()}


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.default_rate_by_segment(load(spark, data_dir)["application_train"])


def approval_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.approval_rate_by_gender(t["application_train"], t["previous_application"])


def approval_rate_by_income_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.approval_rate_by_income_type(t["application_train"], t["previous_application"])


def top_previous_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.top_previous_credit(t["application_train"], t["previous_application"])


def high_risk_late_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.high_risk_late_payers(t["application_train"], t["installments_payments"])


def high_risk_late_payers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.high_risk_late_payers(t["application_train"], t["installments_payments"], approx=True)


def instability_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.instability_score(t["application_train"], t["bureau"], t["installments_payments"])


def customer_payment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.customer_payment_delay(load(spark, data_dir)["installments_payments"])


def customer_bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.customer_bureau_summary(load(spark, data_dir)["bureau"])


def repayment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.repayment_curve(t["application_train"], t["installments_payments"])


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.arrears_roll_rates(load(spark, data_dir)["installments_payments"])


def risk_factor_power(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.risk_factor_power(t["application_train"], t["previous_application"], t["bureau"], t["installments_payments"])


def default_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return default_model.default_risk_scores(t["application_train"], t["previous_application"], t["bureau"], t["installments_payments"])


def customer_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load(spark, data_dir)
    return credit.customer_risk_features(t["application_train"], t["previous_application"], t["bureau"],
                                         t["installments_payments"])


def _dataframe_answers(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    app, prev = t["application_train"], t["previous_application"]
    bureau, inst = t["bureau"], t["installments_payments"]
    return {
        "default_rate_by_segment": credit.default_rate_by_segment(app),
        "approval_rate_by_gender": credit.approval_rate_by_gender(app, prev),
        "top_previous_credit": credit.top_previous_credit(app, prev),
        "high_risk_late_payers": credit.high_risk_late_payers(app, inst),
        "instability_score": credit.instability_score(app, bureau, inst),
    }


def credit_risk_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the five questions with DataFrame plans and with SQL, and reconcile them.

    One row per question: rows of each answer and rows on which they disagree
    (zero when both styles agree exactly).
    """
    tables = load(spark, data_dir)
    rows = None
    for question, frame in _dataframe_answers(tables).items():
        sql_answer = read_query(spark, QUESTIONS[question], tables)
        diff = reconcile(frame, sql_answer, "dataframe_only", "sql_only")
        row = (
            frame.agg(F.count(F.lit(1)).alias("dataframe_rows"))
            .crossJoin(sql_answer.agg(F.count(F.lit(1)).alias("sql_rows")))
            .crossJoin(diff.agg(F.count(F.lit(1)).alias("mismatched_rows")))
            .select(F.lit(question).alias("question"), "dataframe_rows", "sql_rows", "mismatched_rows")
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def check_schema(spark: SparkSession, path: str, declared) -> None:
    """Fail when a file's columns or types differ from the declared schema."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    if found != wanted:
        raise ValueError(f"{path} does not match its declared schema: found {found}, declared {wanted}")


def ingest_files(spark: SparkSession, source_dir: str, store_dir: str, fmt: str = "csv",
                 tables: dict | None = None) -> DataFrame:
    """Load downloaded text files (``<table>.<fmt>``) under declared schemas into Parquet tables.

    Every file is read with ``FAILFAST`` and written only after all of them
    parsed completely: each table is first fully parsed and counted, then written.
    """
    tables = tables or schemas.CREDIT_TABLES
    frames = {name: read_files(spark, f"{source_dir.rstrip('/')}/{name}.{fmt}", fmt, schema)
              for name, schema in tables.items()}
    # Hashing every column makes the reader convert every value; a plain
    # count would skip parsing and miss malformed records.
    read_counts = {name: df.agg(F.count(F.lit(1)), F.max(F.xxhash64(*df.columns))).collect()[0][0]
                   for name, df in frames.items()}
    out = []
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(table_path(store_dir, name))
        written = read_table(spark, store_dir, name, tables[name]).count()
        out.append((name, read_counts[name], written))
    return spark.createDataFrame(out, "table_name string, rows_read bigint, rows_written bigint")


def ingest_tables(spark: SparkSession, source_dir: str, store_dir: str,
                  tables: dict | None = None) -> DataFrame:
    """Load downloaded loan tables into the store under declared schemas.

    Every file is checked against its schema before anything is written; the
    written tables are read back and counted, so ``rows_written`` reports what
    the store holds. Rows are copied whole, repeats included.
    """
    tables = tables or schemas.CREDIT_TABLES
    for name, schema in tables.items():
        check_schema(spark, table_path(source_dir, name), schema)
    counts = []
    for name, schema in tables.items():
        df = read_table(spark, source_dir, name, schema)
        df.write.mode("errorifexists").parquet(table_path(store_dir, name))
        written = read_table(spark, store_dir, name, schema)
        counts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"))
            .crossJoin(written.agg(F.count(F.lit(1)).alias("rows_written")))
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def ingest_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four loan tables into a fresh store folder below the checkpoint root."""
    return ingest_tables(spark, data_dir, fresh_subdir(spark, "credit-store"))
