"""Reading a SQLite table into Spark in parallel, split by rowid range.

Match results are often kept in a single SQLite file. This Python data
source lets ``spark.read`` scan such a table in several partitions: the
planner reads the table's rowid bounds once, splits them into equal ranges,
and each task opens the file and reads its range. The file must be on a path
every executor can read (a shared mount).

A table without ``match_id`` gets its rowid as ``match_id`` when the
requested schema asks for that column, so matches keep a unique id that
breaks ties between matches of the same date.

    spark.dataSource.register(SqliteTable)
    df = (spark.read.format("sqlite_table").schema(MATCH_SCHEMA)
          .option("path", "/shared/tennis.sqlite").option("table", "matches")
          .option("partitions", "64").load())
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# SQLite declared-type affinities and the Spark types they read as.
AFFINITY_TYPES = (("INT", T.LongType()), ("CHAR", T.StringType()), ("CLOB", T.StringType()),
                  ("TEXT", T.StringType()), ("REAL", T.DoubleType()), ("FLOA", T.DoubleType()),
                  ("DOUB", T.DoubleType()))


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


class RowidRange(InputPartition):
    def __init__(self, low: int, high: int):
        super().__init__((low, high))
        self.low, self.high = low, high


class SqliteTable(DataSource):
    """``spark.read.format("sqlite_table")`` with options ``path``, ``table`` and ``partitions``."""

    @classmethod
    def name(cls) -> str:
        return "sqlite_table"

    def schema(self) -> T.StructType:
        with _connect(self.options["path"]) as con:
            info = con.execute(f"PRAGMA table_info({_quote(self.options['table'])})").fetchall()
        if not info:
            raise ValueError(f"no table {self.options['table']!r} in {self.options['path']}")
        fields = []
        for _, col, declared, *_ in info:
            kind = next((t for key, t in AFFINITY_TYPES if key in (declared or "").upper()),
                        T.StringType())
            fields.append(T.StructField(col, kind, True))
        return T.StructType(fields)

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SqliteReader(self.options, schema)


class SqliteReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.parts = int(options.get("partitions", "8"))
        self.schema = schema

    def partitions(self) -> list[InputPartition]:
        with _connect(self.path) as con:
            low, high = con.execute(f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}").fetchone()
        if low is None:
            return [RowidRange(0, -1)]
        step = max(1, -(-(high - low + 1) // self.parts))
        return [RowidRange(a, min(a + step - 1, high)) for a in range(low, high + 1, step)]

    def read(self, partition: RowidRange):
        with _connect(self.path) as con:
            present = {r[1] for r in con.execute(f"PRAGMA table_info({_quote(self.table)})")}
            cols = []
            for field in self.schema.fields:
                if field.name in present:
                    cols.append(_quote(field.name))
                elif field.name == "match_id":
                    cols.append("rowid")
                else:
                    cols.append("NULL")
            converters = [_converter(f.dataType) for f in self.schema.fields]
            query = (f"SELECT {', '.join(cols)} FROM {_quote(self.table)} "
                     "WHERE rowid BETWEEN ? AND ? ORDER BY rowid")
            for row in con.execute(query, (partition.low, partition.high)):
                yield tuple(conv(v) for conv, v in zip(converters, row))


def _converter(kind: T.DataType):
    """Coerce SQLite's dynamically typed values to the column's Spark type."""
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return lambda v: None if v is None or v == "" else int(v)
    if isinstance(kind, T.DoubleType):
        return lambda v: None if v is None or v == "" else float(v)
    if isinstance(kind, T.StringType):
        return lambda v: None if v is None else str(v)
    return lambda v: v


def read_sqlite_table(spark: SparkSession, path: str, table: str = "matches",
                      schema: T.StructType | None = None, partitions: int = 8) -> DataFrame:
    """Read a SQLite table in ``partitions`` rowid ranges (registers the source once)."""
    from courtline.session import ship_task_code

    ship_task_code()
    spark.dataSource.register(SqliteTable)
    reader = spark.read.format("sqlite_table").option("path", path).option("table", table) \
        .option("partitions", str(partitions))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()
