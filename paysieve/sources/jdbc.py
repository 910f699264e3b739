"""JDBC database access: bulk reads and writes through Spark, statements over a single connection."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from paysieve.session import is_local

JDBC_SETTINGS = "spark.paysieve.jdbc"

_DERBY_DATABASE_DROPPED = "08006"

# JDBC subprotocols of databases whose string comparison is sensitive to case and trailing spaces.
_EXACT_TEXT_DIALECTS = ("postgresql", "oracle", "sqlite", "duckdb", "h2")


@dataclass(frozen=True)
class Database:
    """Connection settings. `properties` takes JDBC's `user`, `password` and `driver`."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 10_000

    @property
    def compares_text_exactly(self) -> bool:
        """Whether string comparison is exact, so that a text column alone can serve as a key."""
        return self.url.split(":")[1] in _EXACT_TEXT_DIALECTS

    def numbers(self, query: str) -> list[int]:
        """Run `query` and return its first row as integers, with nulls as 0."""
        with closing(self._connect()) as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def execute(self, statement: str) -> int:
        """Run one statement in its own transaction and return the number of affected rows."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    affected_rows = jdbc_statement.executeUpdate(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise
        return affected_rows

    def table_names(self) -> set[str]:
        """Return the lowercase names of the tables in the connection's schema."""
        with closing(self._connect()) as connection:
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            result_set = connection.getMetaData().getTables(catalog, schema, "%", None)
            names = set()
            while result_set.next():
                names.add(result_set.getString("TABLE_NAME").lower())
        return names

    def read(self, table: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a table with one task per predicate. `predicates` must cover each row exactly once."""
        predicates = None if predicates is None else list(predicates)
        read_options = {"fetchsize": str(self.batch_size), "preferTimestampNTZ": "true"}
        options = {**self.properties, **read_options}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert `df` using at most `max_connections` parallel connections."""
        writer = df.write.options(
            numPartitions=self.max_connections, batchsize=self.batch_size
        )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def _connect(self) -> JavaObject:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        if "driver" not in self.properties:
            return java.sql.DriverManager.getConnection(self.url, properties)
        # DriverManager does not see drivers that were added with --jars.
        class_loader = java.lang.Thread.currentThread().getContextClassLoader()
        driver = class_loader.loadClass(self.properties["driver"]).newInstance()
        return driver.connect(self.url, properties)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for trial runs and drop it on exit.

    It opens no port, so it is only reachable in local mode, where tasks run in the driver process.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {JDBC_SETTINGS}.url"
        )
    # By default Derby writes a log into the working directory and caches only a thousand pages.
    system = spark._jvm.java.lang.System
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    system.setProperty("derby.storage.pageCacheSize", "50000")
    url = f"jdbc:derby:memory:paysieve_{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby reports even a successful drop as an exception.
            if exc.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                raise


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by `spark.paysieve.jdbc.url`, `.user`, `.password` and `.driver`.

    `.maxConnections` limits concurrent read or write tasks. Returns None if no URL is set.
    """
    keys = ("url", "user", "password", "driver")
    settings = {key: spark.conf.get(f"{JDBC_SETTINGS}.{key}", None) for key in keys}
    properties = {key: value for key, value in settings.items() if value is not None}
    max_connections = int(spark.conf.get(f"{JDBC_SETTINGS}.maxConnections", "8"))
    return (
        Database(spark, properties.pop("url"), properties, max_connections)
        if "url" in properties
        else None
    )


def session_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Return a context manager for the configured database, falling back to a temporary embedded one."""
    database = configured_database(spark)
    return nullcontext(database) if database else embedded_database(spark)
