"""Serving tables: the long and wide P&L tables a reporting layer reads.

Tables are Parquet catalog tables in one database. Every table has a dense
``id`` continuing across appends and a year that may not be null. Files are
sorted by year, so readers skip what lies outside the years they ask for.

An overwrite or a replacement of years writes the whole table to a new version
folder and then sets the table's location to it. That one catalog change is the
commit: a run that stops before it leaves the table as it was, and a reader that
began earlier goes on with the old version. Old version folders stay until
someone removes them.

Loads run in three steps: conform and guard the rows (a null year or period
label raises inside the job), assign ids (which materialises the rows in
the checkpoint folder, so a rejected load fails before the table is
touched), then write. An append is one Spark job committed by the file
commit protocol: a failed job publishes no files. The ids assume one writer
per table at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerspark.layout import MONTH_NAMES, QUARTER_NAMES, ANNUAL_NAME
from ledgerspark.operators.ids import dense_ids

log = logging.getLogger(__name__)

SERVING_KEYS = ("ano", "negocio", "linea", "pais_territorio_negocio",
                "nivel1", "nivel2", "nivel3", "nivel4", "nivel9")
KEY_TYPES = {"ano": T.IntegerType()} | {k: T.StringType() for k in SERVING_KEYS[1:]}
LONG_COLUMNS = (*SERVING_KEYS, "mes", "total_mes")
WIDE_MEASURES = tuple(n.lower() for n in (*MONTH_NAMES, *QUARTER_NAMES, ANNUAL_NAME))
WIDE_COLUMNS = (*SERVING_KEYS, *WIDE_MEASURES)
# Order of period labels in a long table: months, then quarters, then the year.
PERIOD_ORDER = (*MONTH_NAMES, *QUARTER_NAMES, ANNUAL_NAME)
NOT_NULL = ("ano", "mes")


class LoadRejected(ValueError):
    """A load that would break a table constraint; no row of it was written."""


class MissingColumn(KeyError):
    """A wide load whose input lacks one of the wide table's columns."""


def _lower(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def _long_columns(df: DataFrame) -> list[Column]:
    types = KEY_TYPES | {"mes": T.StringType(), "total_mes": T.DoubleType()}
    return [(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in LONG_COLUMNS]


def conform_long(df: DataFrame) -> DataFrame:
    """The 11 long columns, lower-cased and typed; missing ones are typed nulls, extra ones dropped."""
    df = _lower(df)
    return df.select(*_long_columns(df))


def conform_wide(df: DataFrame) -> DataFrame:
    """The 26 wide columns, lower-cased and typed; a missing one is an error."""
    df = _lower(df)
    missing = [c for c in WIDE_COLUMNS if c not in df.columns]
    if missing:
        raise MissingColumn(f"wide load lacks column(s) {missing}")
    types = KEY_TYPES | {m: T.DoubleType() for m in WIDE_MEASURES}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in WIDE_COLUMNS])


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raise inside the job, naming the column, when any row has a null in ``columns``."""
    guarded = []
    for c in df.columns:
        if c in columns:
            msg = F.lit(f"NOT NULL constraint failed: column {c} is null")
            guarded.append(F.when(F.col(c).isNull(), F.raise_error(msg)).otherwise(F.col(c))
                           .cast(df.schema[c].dataType).alias(c))
        else:
            guarded.append(F.col(c))
    return df.select(*guarded)


def long_order() -> list[Column]:
    """Period-major order: every row of the first label, then the next; keys ascending, nulls first."""
    pos = F.array_position(F.array(*[F.lit(n) for n in PERIOD_ORDER]), F.col("mes"))
    ordinal = F.when(pos == 0, F.lit(len(PERIOD_ORDER) + 1)).otherwise(pos)
    return [ordinal.asc(), F.col("mes").asc_nulls_first(), *[F.col(k).asc_nulls_first() for k in SERVING_KEYS]]


def wide_order() -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in SERVING_KEYS]


class ServingStore:
    """A database of serving tables."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "ledger_serving") -> "ServingStore":
        """A store in a new, uniquely named database."""
        return cls(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    # ---------------------------------------------------------- tables
    def _create(self, table: str, columns: Sequence[str], types: dict) -> None:
        if self.exists(table):
            return
        cols = ", ".join(["id BIGINT"] + [f"{c} {types[c].simpleString().upper()}" for c in columns])
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet "
                       f"LOCATION {_quoted(self._new_version(table))}")

    def _new_version(self, table: str) -> str:
        """A new folder beside the table's other versions."""
        return f"{self.spark.catalog.getDatabase(self.database).locationUri}/{table}/version-{uuid.uuid4().hex}"

    def create_long(self, table: str) -> None:
        self._create(table, LONG_COLUMNS, KEY_TYPES | {"mes": T.StringType(), "total_mes": T.DoubleType()})

    def create_wide(self, table: str) -> None:
        self._create(table, WIDE_COLUMNS, KEY_TYPES | {m: T.DoubleType() for m in WIDE_MEASURES})

    def read(self, table: str) -> DataFrame:
        """The table's rows with ``id`` first and the columns in serving order."""
        t = self.spark.table(self.name(table))
        rest = [c for c in (LONG_COLUMNS if "mes" in t.columns else WIDE_COLUMNS)]
        return t.select("id", *rest)

    def max_id(self, table: str) -> int:
        if not self.exists(table):
            return 0
        value = self.spark.table(self.name(table)).agg(F.max("id")).first()[0]
        return int(value or 0)

    def _append(self, rows: DataFrame, table: str) -> None:
        columns = self.spark.table(self.name(table)).columns
        rows.select(*columns).sortWithinPartitions("ano").write.insertInto(self.name(table))

    def _publish(self, rows: DataFrame, table: str) -> None:
        """Make ``rows`` the table's content by one change of its location."""
        version = self._new_version(table)
        columns = self.spark.table(self.name(table)).columns
        rows.select(*columns).sortWithinPartitions("ano").write.parquet(version)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_quoted(version)}")
        self.spark.catalog.refreshTable(self.name(table))
        log.info("%s is now at %s", self.name(table), version)

    def _with_ids(self, rows: DataFrame, order: list[Column], start: int) -> tuple[DataFrame, int]:
        try:
            return dense_ids(rows, order, start=start)
        except Exception as exc:
            if "NOT NULL constraint failed" in str(exc):
                raise LoadRejected(_constraint_message(exc)) from exc
            raise

    def _load(self, rows: DataFrame, table: str, mode: str, order: list[Column]) -> int:
        if mode not in ("append", "overwrite"):
            raise ValueError(f"mode must be append or overwrite, not {mode!r}")
        ided, n = self._with_ids(rows, order, 1 if mode == "overwrite" else self.max_id(table) + 1)
        (self._publish if mode == "overwrite" else self._append)(ided, table)
        return n

    def load_long(self, df: DataFrame, table: str, mode: str = "append") -> int:
        """Load a long report; returns the number of rows written."""
        self.create_long(table)
        rows = require_not_null(conform_long(df), NOT_NULL)
        return self._load(rows, table, mode, long_order())

    def load_wide(self, df: DataFrame, table: str, mode: str = "append") -> int:
        """Load a wide report; returns the number of rows written."""
        rows = require_not_null(conform_wide(df), ("ano",))
        self.create_wide(table)
        return self._load(rows, table, mode, wide_order())

    def adopt_long(self, rows: DataFrame, table: str) -> int:
        """Append rows that already carry ids (an existing serving table), keeping them."""
        self.create_long(table)
        low = _lower(rows)
        conformed = low.select(F.col("id").cast("bigint").alias("id"), *_long_columns(low))
        self._append(require_not_null(conformed, NOT_NULL), table)
        return self.spark.table(self.name(table)).count()

    def replace_years(self, df: DataFrame, table: str, years: Sequence[int] = ()) -> tuple[int, int]:
        """Replace every year present in ``df``, and all of ``years``, with the rows of ``df``; other years stay.

        Returns ``(rows removed, rows added)``. The new rows' ids continue
        after the largest id the table held before. All years change at once.
        """
        self.create_long(table)
        rows = require_not_null(conform_long(df), NOT_NULL)
        ided, added = self._with_ids(rows, long_order(), self.max_id(table) + 1)
        filled = {r[0] for r in ided.select("ano").distinct().collect()}
        existing, replaced = self.spark.table(self.name(table)), F.col("ano").isin(*filled, *years)
        removed = existing.where(replaced).count()
        if added or removed:
            self._publish(existing.where(~replaced).unionByName(ided), table)
        return removed, added

    def drop(self, table: str) -> None:
        """Drop the table if it exists; its version folders stay."""
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": f"{self.database}.{table}"})

    def reload_long(self, df: DataFrame, table: str) -> int:
        """Drop the table if it exists, create it and load ``df``; ids start at 1."""
        self.drop(table)
        return self.load_long(df, table, mode="append")

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary)

    def summary(self) -> DataFrame:
        """One row per table of the store: lower-case name and row count."""
        schema = "tabla string, row_count bigint"
        parts = [self.spark.table(self.name(t)).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t.lower()).alias("tabla"), "row_count") for t in self.tables()]
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def sql(self, query: str, args: dict | None = None) -> DataFrame:
        """Run a query in Spark's dialect with this store as the current database."""
        catalog = self.spark.catalog
        previous = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query, args=args)
        finally:
            catalog.setCurrentDatabase(previous)


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _constraint_message(exc: Exception) -> str:
    text = str(exc)
    start = text.find("NOT NULL constraint failed")
    return text[start:].split("\n")[0] if start >= 0 else text
