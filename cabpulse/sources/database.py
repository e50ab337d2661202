"""JDBC access to the state, fact, quarantine and snapshot tables in a relational database.

Spark writes a load's rows to staging tables in parallel. One transaction of set-based statements then
merges them into the target tables and records the load, so it is applied atomically and at most once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    encode,
    length,
    lit,
    replace,
)

from cabpulse import schemas
from cabpulse.operators.upsert import upsert
from cabpulse.session import checkpoint, is_local

JDBC_SETTINGS_PREFIX = "spark.cabpulse.jdbc"
LEDGER_TABLE_NAME = "finished_loads"
MAX_STAGING_ATTEMPTS = 3

# Maps Spark column names to their names in existing databases, where they differ.
DATABASE_COLUMN_NAMES = {
    "timestamp_utc": "timestampUTC",
    "minute_start": "time",
    "ping_count": "count",
}


@dataclass(frozen=True)
class Table:
    """A database table definition.

    Attributes:
        schema: The Spark schema, as a DDL string.
        spread_by: The string column used to range-partition parallel reads, if any.
        nullable: The string columns that may be null.
        documents: The string columns of unbounded length.
    """

    name: str
    schema: str
    spread_by: str | None
    nullable: tuple[str, ...] = ()
    documents: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The Spark column names."""
        return schemas.column_names(self.schema)


STATE_TABLE = Table(
    "last_connexions", schemas.STATE_SCHEMA, "taxi", nullable=("status", "operator")
)
FACT_TABLE = Table("table_taxi", schemas.FACTS_SCHEMA, "taxi_id")
SNAPSHOT_TABLE = Table("last_test", "donnees string", None, documents=("donnees",))
QUARANTINE_TABLE = Table(
    "quarantine", schemas.QUARANTINE_SCHEMA, None, documents=("raw",)
)


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types, limits and SQL generation.

    Attributes:
        text: The column type for strings used in comparisons.
        long_text: The column type that accepts any string Spark writes, including null.
        timestamp: The column type for timestamps.
        same_text: SQL template for exact equality of two strings, ``{0}`` and ``{1}``.
        longest_text: The maximum length of ``text`` in UTF-16 code units, if limited.
        holds_nul: Whether strings may contain the NUL character (U+0000).
    """

    text: str
    long_text: str
    timestamp: str
    same_text: str
    longest_text: int | None = None
    holds_nul: bool = True

    def create(self, name: str, table: Table, staging: bool = False) -> str:
        """Build the CREATE TABLE statement for a table or its staging table."""
        sql_types = {
            "string": self.text,
            "timestamp": self.timestamp,
            "bigint": "BIGINT",
            "int": "INTEGER",
        }
        long_text_columns = table.documents + (table.nullable if staging else ())
        column_defs = [
            f"{_quote_column(column)} {self.long_text if column in long_text_columns else sql_types[data_type]}"
            for column, data_type in schemas.column_types(table.schema).items()
        ]
        return f"CREATE TABLE {name} ({', '.join(column_defs)})"

    def staged(self, table: Table, column: str) -> str:
        """Build a reference to a column of the ``staged`` alias, cast to its type in ``table`` if needed."""
        column_ref = f"staged.{_quote_column(column)}"
        return (
            f"CAST({column_ref} AS {self.text})"
            if column in table.nullable
            else column_ref
        )

    def insert(self, table: Table, staging: str) -> str:
        """Build the INSERT statement that appends a staging table to its target table."""
        column_list = ", ".join(map(_quote_column, table.columns))
        select_list = ", ".join(self.staged(table, column) for column in table.columns)
        return f"INSERT INTO {table.name} ({column_list}) SELECT {select_list} FROM {staging} staged"

    def upsert(
        self,
        table: Table,
        staging: str,
        keys: Sequence[str],
        update_columns: Sequence[str],
    ) -> list[str]:
        """Build the statements that upsert a staging table with one row per key. No unique index is required."""
        join_condition = " AND ".join(
            self.same_text.format(f"kept.{_quote_column(key)}", self.staged(table, key))
            for key in keys
        )
        match_clause = f"FROM {staging} staged WHERE {join_condition}"
        assignments = ", ".join(
            f"{_quote_column(name)} = (SELECT {self.staged(table, name)} {match_clause})"
            for name in update_columns
        )
        update = (
            [
                f"UPDATE {table.name} kept SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
            ]
            if update_columns
            else []
        )
        return [
            f"CREATE INDEX {staging}_key ON {staging} ({_quote_column(keys[0])})",
            *update,
            f"{self.insert(table, staging)} WHERE NOT EXISTS (SELECT 1 FROM {table.name} kept WHERE {join_condition})",
        ]


DIALECTS = {
    "postgresql": Dialect(
        "TEXT", "TEXT", "TIMESTAMP WITH TIME ZONE", "{0} = {1}", holds_nul=False
    ),
    # Derby ignores trailing spaces in string comparisons.
    "derby": Dialect(
        "VARCHAR(32672)",
        "CLOB",
        "TIMESTAMP",
        "{0} = {1} AND LENGTH({0}) = LENGTH({1})",
        32_672,
    ),
}


class FleetDatabase:
    """A database that stores the state, facts, state snapshots and a ledger of finished loads.

    Args:
        url: JDBC URL of a PostgreSQL or Derby database.
        properties: JDBC connection properties, such as ``user`` and ``password``.
        max_connections: Maximum number of concurrent connections Spark may open.
        batch_size: Rows per database round trip.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
        batch_size: int = 10_000,
    ):
        dialect_name = url.removeprefix("jdbc:").partition(":")[0]
        if dialect_name not in DIALECTS:
            raise ValueError(
                f"Unsupported database {dialect_name!r}; use one of {sorted(DIALECTS)}."
            )
        self.spark = spark
        self._url = url
        self._sql = DIALECTS[dialect_name]
        self._properties = dict(properties or {})
        self._connections = max_connections
        self._options = self._properties | {
            "batchsize": str(batch_size),
            "fetchsize": str(batch_size),
        }

    def create_tables(self) -> None:
        """Create any missing tables, including the ledger of finished loads."""
        tables = STATE_TABLE, FACT_TABLE, SNAPSHOT_TABLE, QUARANTINE_TABLE
        statements = {
            table.name: [self._sql.create(table.name, table)] for table in tables
        }
        state_name = STATE_TABLE.name
        statements[state_name].append(
            f'CREATE INDEX {state_name}_key ON {state_name} ("taxi", "operator")'
        )
        statements[LEDGER_TABLE_NAME] = [
            f'CREATE TABLE {LEDGER_TABLE_NAME} ("name" VARCHAR(200) PRIMARY KEY)'
        ]
        with self._connection() as connection:
            existing_tables = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            while existing_tables.next():
                statements.pop(existing_tables.getString("TABLE_NAME").lower(), None)
        self._execute(*chain(*statements.values()))

    def has_finished(self, load_name: str) -> bool:
        """Return whether the named load has been applied."""
        with self._connection() as connection:
            query = connection.prepareStatement(
                f'SELECT 1 FROM {LEDGER_TABLE_NAME} WHERE "name" = ?'
            )
            query.setString(1, load_name)
            return query.executeQuery().next()

    def read(self, table: Table) -> DataFrame:
        """Read a table, in parallel if it has a partition column."""
        predicates = table.spread_by and _key_range_predicates(
            table.spread_by, self._cuts(table)
        )
        df = self.spark.read.jdbc(
            self._url, table.name, predicates=predicates, properties=self._options
        )
        # Empty metadata drops the length limit that Spark records for a VARCHAR column.
        return df.select(
            [
                col(DATABASE_COLUMN_NAMES.get(name, name)).alias(name, metadata={})
                for name in table.columns
            ]
        )

    def append(self, load_name: str, table: Table, df: DataFrame) -> None:
        """Append rows to a table, unless the named load has already been applied."""
        if not self.has_finished(load_name):
            with self._staged(table, df) as staging:
                self._execute(self._sql.insert(table, staging), finishing=[load_name])

    def upsert(
        self,
        table: Table,
        updates: DataFrame,
        keys: Sequence[str],
        update_columns: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        """Upsert ``updates`` into a table in one transaction, with the semantics of ``operators.upsert``."""
        with self._staged(
            table, _collapse_updates(table, updates, keys, update_columns, order_by)
        ) as staging:
            self._execute(*self._sql.upsert(table, staging, keys, update_columns))

    def apply_loads(
        self,
        load_names: Sequence[str],
        facts: DataFrame,
        state_updates: DataFrame,
        quarantine_rows: DataFrame | None = None,
    ) -> None:
        """Atomically append ``facts`` and ``quarantine_rows`` and upsert ``state_updates`` in ``slot`` order."""
        upsert_columns = schemas.STATE_KEY, schemas.STATE_VALUE_COLUMNS
        with ExitStack() as stack:
            fact_staging = stack.enter_context(self._staged(FACT_TABLE, facts))
            collapsed_updates = _collapse_updates(
                STATE_TABLE, state_updates, *upsert_columns, ["slot"]
            )
            state_staging = stack.enter_context(
                self._staged(STATE_TABLE, collapsed_updates)
            )
            statements = [
                self._sql.insert(FACT_TABLE, fact_staging),
                *self._sql.upsert(STATE_TABLE, state_staging, *upsert_columns),
            ]
            if quarantine_rows is not None:
                sanitized = quarantine_rows.withColumn(
                    "raw", replace("raw", lit("\0"), lit("\N{REPLACEMENT CHARACTER}"))
                )
                quarantine_staging = stack.enter_context(
                    self._staged(QUARANTINE_TABLE, sanitized)
                )
                statements.append(
                    self._sql.insert(QUARANTINE_TABLE, quarantine_staging)
                )
            self._execute(*statements, finishing=load_names)

    def _cuts(self, table: Table) -> list[str]:
        """Return key prefixes, in database collation order, that split a table into roughly equal partitions.

        Only two-character alphanumeric prefixes are considered, so there are at most 3,844 and none needs escaping.
        """
        key = _quote_column(table.spread_by)
        prefix_query = f"SELECT SUBSTR({key}, 1, 2) AS prefix FROM {table.name} WHERE LENGTH({key}) >= 2"
        # Without the OFFSET, a database may ignore ORDER BY in a subquery.
        count_query = f"SELECT prefix, COUNT(*) AS n FROM ({prefix_query}) keyed GROUP BY prefix ORDER BY prefix OFFSET 0 ROWS"
        sorted_counts = self.spark.read.jdbc(
            self._url, f"({count_query}) sizes", properties=self._options
        )
        prefix_counts = sorted_counts.where(
            col("prefix").rlike("^[A-Za-z0-9]{2}")
        ).collect()
        total = sum(count for _, count in prefix_counts)
        cumulative_count = 0
        boundaries = []
        for prefix, count in prefix_counts:
            if cumulative_count * self._connections >= total * (len(boundaries) + 1):
                boundaries.append(prefix)
            cumulative_count += count
        return boundaries

    def _refuse_unstorable(self, table: Table, df: DataFrame) -> None:
        """Raise ``ValueError`` for strings that the database would truncate or cannot store."""
        string_columns = [
            name
            for name, data_type in schemas.column_types(table.schema).items()
            if data_type == "string"
        ]
        violations = (
            []
            if self._sql.holds_nul
            else [col(name).contains("\0") for name in string_columns]
        )
        if max_length := self._sql.longest_text:
            bounded_columns = [
                name for name in string_columns if name not in table.documents
            ]
            violations += [
                length(encode(name, "UTF-16BE")) > 2 * max_length
                for name in bounded_columns
            ]
        if not df.where(array_contains(array(lit(False), *violations), True)).isEmpty():
            raise ValueError(
                f"A text for {table.name} is too long for this database, or has a character it lacks."
            )

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Write rows to a new staging table, yield its name and drop it on exit.

        A task that fails just after committing is retried and writes duplicate rows. A row count check
        detects this and restarts the write.
        """
        df = checkpoint(
            df.select(table.columns).withColumnsRenamed(DATABASE_COLUMN_NAMES)
        )
        self._refuse_unstorable(table, df)
        expected_count = df.count()
        staging = f"staging_{uuid.uuid4().hex}"
        self._execute(self._sql.create(staging, table, staging=True))
        try:
            for _ in range(MAX_STAGING_ATTEMPTS):
                df.write.option("numPartitions", self._connections).jdbc(
                    self._url, staging, "append", self._options
                )
                if self._row_count(staging) == expected_count:
                    break
                self._execute(f"DELETE FROM {staging}")
            else:
                raise RuntimeError(
                    f"Could not stage exactly {expected_count} rows in {MAX_STAGING_ATTEMPTS} attempts."
                )
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _row_count(self, table_name: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table_name}"
            )
            result.next()
            return result.getLong(1)

    def _execute(self, *statements: str, finishing: Sequence[str] = ()) -> None:
        """Run statements in one transaction that also records the loads in ``finishing`` in the ledger.

        The ledger's primary key fails the transaction if any of those loads is already recorded.
        """
        with self._connection() as connection:
            for load_name in finishing:
                ledger_insert = connection.prepareStatement(
                    f'INSERT INTO {LEDGER_TABLE_NAME} ("name") VALUES (?)'
                )
                ledger_insert.setString(1, load_name)
                ledger_insert.executeUpdate()
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection, rolling back uncommitted work and closing it on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
        finally:
            connection.rollback()
            connection.close()


def get_configured_database(spark: SparkSession) -> FleetDatabase:
    """Return the database configured in ``spark.cabpulse.jdbc.url``, with ``.user`` and ``.password`` as credentials.

    If no URL is set, a local session gets a new in-memory Derby database visible only to its own process.
    """
    url = spark.conf.get(f"{JDBC_SETTINGS_PREFIX}.url", None)
    if url is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {JDBC_SETTINGS_PREFIX}.url to a database that all executors can reach."
            )
        # Derby would otherwise write its log into the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        url = f"jdbc:derby:memory:fleet{uuid.uuid4().hex};create=true"
    credentials = {
        name: spark.conf.get(f"{JDBC_SETTINGS_PREFIX}.{name}", None)
        for name in ("user", "password")
    }
    return FleetDatabase(
        spark, url, {name: value for name, value in credentials.items() if value}
    )


def _key_range_predicates(column: str, boundaries: Sequence[str]) -> list[str]:
    """Build range predicates such that each row matches exactly one. ``boundaries`` must be ascending and alphanumeric."""
    key = _quote_column(column)
    if not boundaries:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= '{low}' AND {key} < '{high}'" for low, high in pairwise(boundaries)
    ]
    return [
        f"{key} IS NULL OR {key} < '{boundaries[0]}'",
        *inner_ranges,
        f"{key} >= '{boundaries[-1]}'",
    ]


def _collapse_updates(
    table: Table,
    updates: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Reduce updates to one row per key by upserting them into an empty table."""
    return upsert(
        updates.select(table.columns).limit(0), updates, keys, update_columns, order_by
    )


def _quote_column(column: str) -> str:
    return f'"{DATABASE_COLUMN_NAMES.get(column, column)}"'
