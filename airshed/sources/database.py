"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from math import ceil
from typing import Any
from urllib.parse import urlparse
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from airshed.functions.times import EPOCH, MICROSECOND, as_utc
from airshed.operators.ranking import with_position
from airshed.schemas import (
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    build_schema,
    require_columns,
)
from airshed.session import is_local_mode, run_concurrently
from airshed.sources.parquet import empty_frame, lowercase_columns
from airshed.sources.scratch import materialize

log = logging.getLogger(__name__)

URL_SETTING = "spark.airshed.database.url"
USER_SETTING = "spark.airshed.database.user"
PASSWORD_SETTING = "spark.airshed.database.password"
CONNECTIONS_SETTING = "spark.airshed.database.connections"

JDBC_BATCH_SIZE = 10_000
MAX_STAGING_ATTEMPTS = 3

_BATCH_COLUMN = "load_batch"
_COPY = "_copy"
_LEDGER_SCHEMA = build_schema(load_id=BIGINT, load_batch=INT)
_MAX_KEY_LENGTH = 32_000


class DatabaseSettingsError(ValueError):
    """Raised when the session config lacks a database URL or credentials."""


@dataclass(frozen=True)
class Database:
    """A JDBC database client with a per-job connection limit and a transaction batch size."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    batch_rows: int = 50_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the session config. Raises if a required setting is missing."""
        keys = (URL_SETTING, USER_SETTING, PASSWORD_SETTING)
        values = [spark.conf.get(key, None) for key in keys]
        missing = [key for key, value in zip(keys, values) if not value]
        if missing:
            raise DatabaseSettingsError(f"missing settings: {', '.join(missing)}")
        connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        return cls(spark, *values, connections)

    @classmethod
    def embedded(cls, spark: SparkSession, directory: str) -> Database:
        """Use an embedded Derby database in the driver JVM, for local runs without a server."""
        uri = urlparse(directory)
        if not is_local_mode(spark) or uri.scheme not in ("", "file"):
            raise DatabaseSettingsError(
                f"an embedded database needs a local session and folder; set {URL_SETTING}"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{uri.path}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{uri.path}/derby;create=true", connections=4)

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self._write(self._encode(empty_frame(self.spark, schema)), table)

    def append(self, df: DataFrame, table: str, resume: bool = True) -> int:
        """Append rows to a table, creating it if needed, and return the input row count.

        Each batch of ``batch_rows`` is committed atomically and exactly once. A failed batch raises.
        With ``resume``, the ``<table>_loads`` table tracks committed batches until the load
        completes, so retrying with the same rows appends only the remaining batches.
        """
        return self._load(df, table, keys=(), resume=resume)

    def upsert(self, df: DataFrame, table: str, keys: Sequence[str]) -> int:
        """Write rows like :meth:`append`, replacing existing rows that match on ``keys``.

        String keys are compared exactly and may be null. Other keys must not be null.
        """
        return self._load(df, table, keys, resume=False)

    def delete(
        self,
        table: str,
        time_column: str,
        since: datetime | None = None,
        before: datetime | None = None,
    ) -> None:
        """Delete the rows in a time range, in transactions of about ``batch_rows`` rows."""
        column = self._stored_column(table, time_column)
        time_filter = self._period(column, since, before)
        num_batches = ceil(self._count(table, time_filter) / self.batch_rows)
        for predicate in self._even_ranges(table, column, time_filter, num_batches):
            self._execute(f"DELETE FROM {table} WHERE {predicate}")

    def read(
        self,
        table: str,
        schema: StructType,
        split_on: str,
        optional: Collection[str] = (),
        since: datetime | None = None,
    ) -> DataFrame:
        """Read the ``schema`` columns from a table, optionally filtered to ``split_on >= since``.

        The read is range-partitioned on ``split_on`` so that each connection fetches an equal share
        of the matching rows. Missing ``optional`` columns are omitted; other missing columns raise.
        """
        table_columns = self._reader(table).load().columns
        require_columns(
            table_columns,
            [name for name in schema.names if name not in optional],
            table,
        )
        column = self._stored_column(table, split_on)
        predicates = self._even_ranges(
            table, column, self._period(column, since), self.connections
        )
        options = {**self._options, "fetchsize": str(JDBC_BATCH_SIZE)}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        df = lowercase_columns(df)
        return self._decode(df, StructType([f for f in schema if f.name in df.columns]))

    def _load(
        self, df: DataFrame, table: str, keys: Sequence[str], resume: bool
    ) -> int:
        self.create(table, df.schema)
        columns = df.columns
        ledger_table = f"{table}_loads"
        df = materialize(
            self._encode(df).withColumn(_COPY, monotonically_increasing_id())
        )
        digest = xxhash64(
            F.sum(xxhash64(*columns).cast("decimal(38)")), lit(self.batch_rows)
        )
        row_count, load_id = df.agg(count("*"), digest).first()
        pending_ids = set(range(ceil(row_count / self.batch_rows)))
        if resume:
            self.create(ledger_table, _LEDGER_SCHEMA)
            committed_df = (
                self._reader(ledger_table).load().filter(col("load_id") == load_id)
            )
            pending_ids -= {row[_BATCH_COLUMN] for row in committed_df.collect()}

        def commit_batch(staging_table: str, batch_id: int) -> None:
            ledger_statements = (
                [f"INSERT INTO {ledger_table} VALUES ({load_id}, {batch_id})"]
                if resume
                else []
            )
            self._execute(
                *self._moves(
                    staging_table, batch_id, table, df.drop(_COPY).schema, keys
                ),
                *ledger_statements,
            )

        batched_df = self._numbered(df, row_count)
        batch_ids = sorted(pending_ids)
        # Run upsert batches serially, since concurrent deletes on the same table could deadlock.
        parallelism = 1 if keys else self.connections
        for start in range(0, len(batch_ids), parallelism):
            self._commit_staged(
                batched_df,
                batch_ids[start : start + parallelism],
                row_count,
                commit_batch,
            )
        if resume:
            self._execute(
                f"DELETE FROM {ledger_table} WHERE {self._quote('load_id')} = {load_id}"
            )
        return row_count

    def _numbered(self, df: DataFrame, row_count: int) -> DataFrame:
        """Assign batch IDs using a deterministic ordering based only on row content."""
        if row_count <= self.batch_rows:
            return df.drop(_COPY).withColumn(_BATCH_COLUMN, lit(0))
        row_hash = xxhash64(*df.drop(_COPY).columns)
        ranked_df = with_position(df, row_hash, *map(col, df.columns))
        batch_id = ((col("position") - 1) / self.batch_rows).cast("int")
        return materialize(
            ranked_df.withColumn(_BATCH_COLUMN, batch_id).drop(_COPY, "position")
        )

    def _commit_staged(
        self,
        df: DataFrame,
        batch_ids: list[int],
        row_count: int,
        commit_batch: Callable[[str, int], None],
    ) -> None:
        """Stage batches, one per task and connection, and commit those with the expected row count.

        If an executor is lost just after a task commits, Spark retries the task and stages its batch
        twice. The row count check detects this, and only the affected batch is restaged.
        """
        for _ in range(MAX_STAGING_ATTEMPTS):
            with self._staging_table(df.schema) as staging_table:
                partition_id = (
                    array_position(lit(batch_ids), col(_BATCH_COLUMN)).cast("int") - 1
                )
                pending_df = df.filter(col(_BATCH_COLUMN).isin(batch_ids))
                self._write(
                    pending_df.repartitionById(len(batch_ids), partition_id),
                    staging_table,
                )
                valid_ids = [
                    batch_id
                    for batch_id in batch_ids
                    if self._count(
                        staging_table, f"{self._quote(_BATCH_COLUMN)} = {batch_id}"
                    )
                    == min(self.batch_rows, row_count - batch_id * self.batch_rows)
                ]
                run_concurrently(
                    self.spark,
                    lambda batch_id: commit_batch(staging_table, batch_id),
                    valid_ids,
                )
            if not (
                batch_ids := [
                    batch_id for batch_id in batch_ids if batch_id not in valid_ids
                ]
            ):
                return
            log.warning("staging batches %s again, as their tasks ran twice", batch_ids)
        raise RuntimeError(f"could not stage batches {batch_ids} exactly once")

    def _moves(
        self,
        staging_table: str,
        batch_id: int,
        table: str,
        schema: StructType,
        keys: Sequence[str],
    ) -> list[str]:
        """Build the SQL to insert a staged batch, first deleting any rows that match on ``keys``."""
        quoted_columns = {
            name.lower(): self._quote(name)
            for name in self._reader(table).load().columns
        }
        from_clause = f"FROM {staging_table} staged WHERE staged.{self._quote(_BATCH_COLUMN)} = {batch_id}"
        target_columns = ", ".join(
            quoted_columns[name.lower()] for name in schema.names
        )
        source_columns = ", ".join(map(self._quote, schema.names))
        insert_sql = f"INSERT INTO {table} ({target_columns}) SELECT {source_columns} {from_clause}"
        if not keys:
            return [insert_sql]
        join_condition = " AND ".join(
            _build_equality_predicate(
                f"staged.{self._quote(key)}",
                f"{table}.{quoted_columns[key]}",
                schema[key].dataType,
            )
            for key in keys
        )
        return [
            f"DELETE FROM {table} WHERE EXISTS (SELECT 1 {from_clause} AND {join_condition})",
            insert_sql,
        ]

    def _even_ranges(
        self, table: str, column: StructField, where: str, num_ranges: int
    ) -> list[str]:
        """Build range predicates for the matching rows, using quantiles to avoid skew from outliers."""
        name = self._quote(column.name)
        row_count = self._count(table, where)
        ordered_query = f"SELECT {name} FROM {table} WHERE {where} ORDER BY {name}"
        quantiles = (
            self._value(
                f"{ordered_query} OFFSET {row_count * i // num_ranges} ROWS FETCH FIRST 1 ROWS ONLY"
            )
            for i in range(1, num_ranges)
        )
        quote = "" if isinstance(column.dataType, NumericType) else "'"
        bounds = [
            quote + value.replace("'", "''") + quote
            for value in dict.fromkeys(quantiles)
            if value
        ]
        if not bounds:
            return [where]
        inner_ranges = [
            f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(bounds)
        ]
        ranges = [
            f"({name} < {bounds[0]} OR {name} IS NULL)",
            *inner_ranges,
            f"{name} >= {bounds[-1]}",
        ]
        return [f"{where} AND {condition}" for condition in ranges]

    def _period(
        self,
        column: StructField,
        since: datetime | None,
        before: datetime | None = None,
    ) -> str:
        def to_sql_literal(timestamp: datetime) -> str:
            if column.dataType == BIGINT:
                return str((as_utc(timestamp) - EPOCH) // MICROSECOND)
            java = self.spark._jvm.java
            instant = java.time.Instant.parse(as_utc(timestamp).isoformat())
            return self._dialect.compileValue(
                getattr(java.sql.Timestamp, "from")(instant)
            )

        bounds = [
            (op, timestamp)
            for op, timestamp in ((">=", since), ("<", before))
            if timestamp
        ]
        predicates = [
            f"{self._quote(column.name)} {op} {to_sql_literal(timestamp)}"
            for op, timestamp in bounds
        ]
        return " AND ".join(predicates) or "1 = 1"

    def _encode(self, df: DataFrame) -> DataFrame:
        """Encode timestamps as epoch microseconds if the database's timestamps have no time zone.

        Such columns store the host's local time, which repeats an hour when daylight saving ends.
        """
        if self.url.startswith("jdbc:postgresql:"):
            return df
        timestamp_columns = [
            column.name for column in df.schema if column.dataType == TIMESTAMP
        ]
        return df.withColumns({name: unix_micros(name) for name in timestamp_columns})

    @staticmethod
    def _decode(df: DataFrame, schema: StructType) -> DataFrame:
        encoded_columns = [
            column.name
            for column in schema
            if column.dataType == TIMESTAMP
            and df.schema[column.name].dataType == BIGINT
        ]
        decoded_df = df.withColumns(
            {name: timestamp_micros(name) for name in encoded_columns}
        )
        return decoded_df.select(
            [col(column.name).cast(column.dataType) for column in schema]
        )

    @property
    def _options(self) -> dict[str, str]:
        options = {"url": self.url, "user": self.user, "password": self.password}
        return {key: value for key, value in options.items() if value is not None}

    def _reader(self, table: str) -> Any:
        reader = self.spark.read.format("jdbc").options(**self._options)
        return reader.options(dbtable=table, fetchsize=JDBC_BATCH_SIZE)

    def _stored_column(self, table: str, name: str) -> StructField:
        columns = self._reader(table).load().schema
        return next(column for column in columns if column.name.lower() == name)

    def _count(self, table: str, where: str) -> int:
        return int(self._value(f"SELECT COUNT(*) FROM {table} WHERE {where}"))

    def _write(self, df: DataFrame, table: str) -> None:
        writer = df.write.format("jdbc").mode("append").options(**self._options)
        writer.save(
            dbtable=table, batchsize=JDBC_BATCH_SIZE, numPartitions=self.connections
        )

    @contextmanager
    def _staging_table(self, schema: StructType) -> Iterator[str]:
        staging_table = f"airshed_staging_{uuid4().hex[:12]}"
        self.create(staging_table, schema)
        try:
            yield staging_table
        finally:
            try:
                self._execute(f"DROP TABLE {staging_table}")
            except Py4JJavaError:
                log.warning(
                    "could not drop the staging table %s", staging_table, exc_info=True
                )

    @property
    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quote(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def _value(self, query: str) -> str | None:
        """Run a query and return the first column of its first row as a string."""
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            return result.getString(1) if result.next() else None

    def _execute(self, *commands: str) -> None:
        with self._transaction() as statement:
            for command in commands:
                statement.execute(command)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        manager = self.spark._jvm.java.sql.DriverManager
        with closing(
            manager.getConnection(self.url, self.user, self.password)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def _build_equality_predicate(left: str, right: str, data_type: DataType) -> str:
    """Build a SQL equality predicate that is exact and null-safe for strings.

    Some databases cannot compare long text columns and ignore trailing spaces in short ones.
    """
    if data_type != STRING:
        return f"{left} = {right}"
    casts = [
        f"CAST({operand} AS VARCHAR({_MAX_KEY_LENGTH}))" for operand in (left, right)
    ]
    exact_match = f"LENGTH({left}) = LENGTH({right}) AND {casts[0]} = {casts[1]}"
    return f"({left} IS NULL AND {right} IS NULL OR {exact_match})"
