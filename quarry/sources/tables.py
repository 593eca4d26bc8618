"""Tables of a job in Spark's catalog.

The tables of a root folder form a database. A table's rows are written to a new folder first and the catalog is
pointed at it afterwards, so a failed refresh leaves the previous rows readable, and a DataFrame read before a refresh
still finds its files. Streams append each micro-batch as a partition. Nothing is deleted; retention is left to the
operator.

Tables outlive the session if its catalog does, as with a Hive metastore.
"""

from __future__ import annotations

import uuid
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Partition column of the tables that streams append to.
BATCH = "batch"


def _quoted(text: str) -> str:
    """A text as an SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = f"quarry_{blake2b(self.root.encode(), digest_size=8).hexdigest()}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quoted(self.root)}")

    def _name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._name(name))

    def read(self, name: str) -> DataFrame:
        """The table's current rows."""
        if not self.exists(name):
            raise KeyError(f"table {name!r} does not exist under {self.root}")
        self.spark.catalog.refreshTable(self._name(name))  # another session may have written it
        return self.spark.table(self._name(name)).drop(BATCH)

    def _publish(self, name: str, folder: str, schema: StructType) -> None:
        if self.exists(name):
            if self.read(name).schema == schema:
                self.spark.sql(f"ALTER TABLE {self._name(name)} SET LOCATION {_quoted(folder)}")
                return
            self.spark.sql(f"DROP TABLE {self._name(name)}")
        self.spark.catalog.createTable(self._name(name), folder, "parquet", schema)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Replace several tables, rows and columns, once every one is written."""
        folders = {name: self._new_folder(name) for name in tables}
        for name, df in tables.items():
            df.write.parquet(folders[name])
        for name, df in tables.items():
            self._publish(name, folders[name], df.schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table with the rows and columns of ``df`` and return it."""
        self.replace_all({name: df})
        return self.read(name)

    def create(self, name: str, schema: StructType) -> None:
        """An empty table with this schema; old rows and columns are gone."""
        self.replace(name, self.spark.createDataFrame([], schema))

    def ensure_all(self, schemas: dict[str, StructType]) -> None:
        """Create every missing table empty."""
        self.replace_all({name: self.spark.createDataFrame([], schema) for name, schema in schemas.items() if not self.exists(name)})

    def _conform(self, name: str, df: DataFrame, by: str, columns: list[str] | None) -> DataFrame:
        """``df`` with the table's columns: by name, by position, or with the given names for its columns."""
        schema = self.read(name).schema
        if by == "position":
            columns = schema.names
        if by in ("position", "columns"):
            if not columns or len(columns) != len(df.columns):
                raise ValueError(f"{name}: {len(df.columns)} values for columns {columns}")
            df = df.toDF(*columns)
        elif missing := set(schema.names) - set(df.columns):
            raise ValueError(f"{name}: input lacks columns {sorted(missing)}")
        values = [(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        return df.select(values)

    def insert(self, name: str, df: DataFrame, by: str = "name", columns: list[str] | None = None) -> DataFrame:
        """Append rows, matched by name, by position or to a list of columns."""
        self._conform(name, df, by, columns).write.insertInto(self._name(name))
        return self.read(name)

    def reload(self, name: str, df: DataFrame, by: str = "name", columns: list[str] | None = None) -> DataFrame:
        """Truncate, then insert: the columns stay and reruns never accumulate rows."""
        return self.replace(name, self._conform(name, df, by, columns))

    def ensure_batches(self, name: str, schema: StructType) -> None:
        """Create a table, if it is missing, that takes micro-batches."""
        if not self.exists(name):
            empty = self.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(""))
            empty.write.partitionBy(BATCH).option("path", self._new_folder(name)).saveAsTable(self._name(name))

    def insert_batch(self, name: str, df: DataFrame, batch_id: int, stream: str = "stream") -> DataFrame:
        """Append a micro-batch at most once and return its rows as stored.

        A batch is known by its number and the ``stream`` it comes from, so several streams may fill a table. One that
        is replayed after it was stored is not written again.
        """
        partition = f"{stream}-{batch_id}"
        spec = f"PARTITION ({BATCH}={_quoted(partition)})"
        if self.spark.sql(f"SHOW PARTITIONS {self._name(name)} {spec}").isEmpty():
            folder = self._new_folder(name)
            self._conform(name, df, "name", None).write.parquet(folder)
            self.spark.sql(f"ALTER TABLE {self._name(name)} ADD {spec} LOCATION {_quoted(folder)}")
        self.spark.catalog.refreshTable(self._name(name))
        return self.spark.table(self._name(name)).where(F.col(BATCH) == partition).drop(BATCH)
