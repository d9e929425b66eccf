"""The four stored tables: card_entries, account_entries, frauds and errors.

A table is a folder of Parquet files below a target folder, one sub-folder per
writer and batch (``<table>/<writer>-<batch>``). A batch is always written with
``overwrite`` into its own sub-folder, so a batch that runs twice (a retried
micro-batch, a re-run backfill) replaces its earlier output instead of adding to
it. Every stored row carries ``created_at``, its load time. ``register_tables``
exposes the tables to SQL, with their fixed schemas even while empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ledgerflow.schemas import TABLES


def stamp_created_at(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Adds ``created_at``: the load time, or a fixed ``at`` (for reproducible tests)."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn("created_at", value)


def table_path(target: str, table: str) -> str:
    return f"{target.rstrip('/')}/{table}"


def store(df: DataFrame, target: str, table: str, writer: str, batch_id: int | str,
          at: dt.datetime | None = None) -> None:
    """Write one batch of rows into a table; re-running the same writer and batch replaces it."""
    columns = [f.name for f in TABLES[table].fields if f.name != "created_at"]
    rows = stamp_created_at(df.select(*columns), at)
    batch = f"{batch_id:012d}" if isinstance(batch_id, int) else batch_id
    rows.write.mode("overwrite").parquet(f"{table_path(target, table)}/{writer}-{batch}")


def store_card_entries(df: DataFrame, target: str, writer: str, batch_id, at=None) -> None:
    store(df, target, "card_entries", writer, batch_id, at)


def store_account_entries(df: DataFrame, target: str, writer: str, batch_id, at=None) -> None:
    store(df, target, "account_entries", writer, batch_id, at)


def store_frauds(df: DataFrame, target: str, writer: str, batch_id, at=None) -> None:
    store(df, target, "frauds", writer, batch_id, at)


def store_errors(df: DataFrame, target: str, writer: str, batch_id, at=None) -> None:
    store(df, target, "errors", writer, batch_id, at)


def read_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """A stored table with its fixed schema; empty (not an error) before the first load."""
    path = table_path(target, table)
    try:
        return spark.read.schema(TABLES[table]).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], TABLES[table])


def register_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Temp views ``card_entries``, ``account_entries``, ``frauds`` and ``errors`` over a target."""
    views = {}
    for table in TABLES:
        df = read_table(spark, target, table)
        df.createOrReplaceTempView(table)
        views[table] = df
    return views


#: Writes one batch of rows: the rows, the table's name, who writes, and the batch's number.
TableWriter = Callable[[DataFrame, str, str, int], None]


def writer_to(target: str | TableWriter) -> TableWriter:
    """A writer into the Parquet tables below a folder; a writer is returned as it is."""
    return target if callable(target) else lambda rows, table, writer, batch_id: store(rows, target, table, writer, batch_id)


@dataclass(frozen=True)
class Database:
    """The four tables in a SQL database: how to run a statement there, and how to append rows to a table.

    As a :data:`TableWriter` it stores a batch under its name in ``load_batch``, after it has
    removed what an earlier, broken run of that batch left. So a repeated batch gives its rows
    once. The tables have the columns of ``schemas.TABLES`` and ``load_batch`` and ``load_row``;
    a unique index on these two also refuses the rows of a task that Spark ran twice.
    """

    execute: Callable[[str], None]
    append: Callable[[DataFrame, str], None]

    def __call__(self, rows: DataFrame, table: str, writer: str, batch_id: int) -> None:
        label = f"{writer}-{batch_id:012d}"
        columns = [f.name for f in TABLES[table].fields if f.name != "created_at"]
        labelled = stamp_created_at(rows.select(*columns)).withColumns({"load_batch": F.lit(label), "load_row": F.monotonically_increasing_id()})
        self.execute(f"DELETE FROM {table} WHERE load_batch = '{label}'")
        self.append(labelled, table)


def jdbc_database(spark: SparkSession, url: str, properties: dict[str, str], batch_size: int = 1000) -> Database:
    """A database reached through JDBC, with ``properties`` such as user, password and driver.

    The driver must be on the classpath, and ``frauds.source_events`` needs array columns.
    """
    def execute(statement: str) -> None:
        jvm = spark.sparkContext._jvm
        if "driver" in properties:
            jvm.java.lang.Class.forName(properties["driver"])
        settings = jvm.java.util.Properties()
        for name, value in properties.items():
            settings.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(url, settings)
        try:
            connection.createStatement().execute(statement)
        finally:
            connection.close()

    def append(rows: DataFrame, table: str) -> None:
        rows.write.mode("append").jdbc(url, table, properties={"batchsize": str(batch_size), **properties})

    return Database(execute, append)
