"""Reading and writing the shared tables.

Tables are folders (or single files) of Parquet by default; format and options pass through so
the same jobs run against any file-based table format on the classpath.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def table_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a whole table lazily; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``base``."""
    return table_scan(spark, table_path(base, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder or file at ``path``, as Spark's readers see it."""
    try:
        spark.read.schema("any string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def table_write(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    **options: str,
) -> str:
    """Save a table; ``mode`` is explicit so reruns replace rather than fail or duplicate."""
    writer = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def table_replace(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace a whole table with a query result."""
    return table_write(df, path, mode="overwrite", fmt=fmt)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str = "Date", fmt: str = "parquet") -> str:
    """Replace only the partitions present in ``df``, leaving every other partition as it was.

    The ``rebalance`` hint clusters rows by the partition column before writing, so a day is
    written by few tasks rather than one file per task and day, while adaptive execution splits
    a day too large for one task.
    """
    (
        df.hint("rebalance", partition_col)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .save(path)
    )
    return path


def raw_append(df: DataFrame, path: str, columns: list[str], fmt: str = "parquet") -> str:
    """Append rows to the raw table under its fixed column list, keeping duplicates."""
    df.select(*columns).write.format(fmt).mode("append").save(path)
    return path
