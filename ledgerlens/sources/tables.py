"""Reading tables of a store folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.session import fresh_subdir


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside the store folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a whole table, optionally with a declared schema.

    With a declared schema Parquet columns are matched by name, and a declared
    column the files lack raises instead of silently reading as NULL (only the
    file footers are consulted).
    """
    path = table_path(base, name)
    reader = spark.read
    if schema is not None:
        present = set(spark.read.parquet(path).columns)
        missing = [f.name for f in schema.fields if f.name not in present]
        if missing:
            raise ValueError(f"{path} lacks declared columns {missing}")
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_tables(spark: SparkSession, base: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def read_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read downloaded files of format ``fmt`` under a declared schema, failing on bad records.

    Text formats use ``FAILFAST``, so a value that does not fit its declared
    type stops the read instead of turning into NULL; CSV files need a header
    row whose names match the schema.
    """
    reader = spark.read.format(fmt).schema(schema)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true").option("enforceSchema", "false")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    For results that several steps use. Spark then knows their real size, so a join
    broadcasts them exactly if they are small, and lost executors cost no recomputation.
    """
    path = fresh_subdir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
