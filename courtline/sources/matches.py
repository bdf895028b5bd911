"""Reading and writing match tables.

A match table has one row per played match, arranged as winner and loser.
Readers check up front that the columns the jobs use are present with the
right types, so a bad source fails before any row is processed, and turn NaN
into NULL so every later rule sees one kind of missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.config import MATCH_SCHEMA, REQUIRED_MATCH_COLUMNS


class SourceError(RuntimeError):
    """A table could not be read or does not carry the columns a job needs."""


def check_columns(schema: T.StructType, required, expected: T.StructType = MATCH_SCHEMA,
                  what: str = "match table") -> None:
    """Fail unless every required column is present with its declared type (nullability aside)."""
    have = {f.name: f.dataType for f in schema.fields}
    want = {f.name: f.dataType for f in expected.fields}
    missing = [c for c in required if c not in have]
    if missing:
        raise SourceError(f"{what} lacks required columns: {', '.join(missing)}")
    wrong = [f"{c} is {have[c].simpleString()}, expected {want[c].simpleString()}"
             for c in required if c in want and have[c].simpleString() != want[c].simpleString()]
    if wrong:
        raise SourceError(f"{what} has columns of the wrong type: {'; '.join(wrong)}")


def read_parquet(spark: SparkSession, path: str, what: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # the reader reports missing paths and bad files alike
        raise SourceError(f"cannot read {what} at {path}: {exc}") from exc


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every DOUBLE column, leaving other columns untouched."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def scan_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read a match table, check the columns the jobs need and turn NaN into NULL.

    Other columns pass through unchanged. The schema check reads only the
    Parquet footers, so it fails before any row is scanned.
    """
    df = read_parquet(spark, path, "match table")
    check_columns(df.schema, REQUIRED_MATCH_COLUMNS)
    return nan_to_null(df)


def read_raw_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read a match table exactly as stored (no NaN handling), for merges and audits."""
    df = read_parquet(spark, path, "match table")
    check_columns(df.schema, REQUIRED_MATCH_COLUMNS)
    return df


def ingest_matches(spark: SparkSession, source: str, dest: str | None = None) -> DataFrame:
    """Read raw matches with the declared schema and return (and optionally write) a typed table.

    Every declared column must be present with its declared type, or the job
    fails before writing. NaN in DOUBLE columns becomes NULL; nothing else
    changes and no row is dropped. When ``dest`` is given the typed table is
    written there as Parquet and the written table is returned.
    """
    raw = read_parquet(spark, source, "match table")
    check_columns(raw.schema, REQUIRED_MATCH_COLUMNS)
    check_columns(raw.schema, [f.name for f in MATCH_SCHEMA.fields])
    typed = nan_to_null(raw.select([f.name for f in MATCH_SCHEMA.fields]))
    if dest is None:
        return typed
    typed.write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def scan_sqlite_matches(spark: SparkSession, path: str, table: str = "matches",
                        partitions: int = 8) -> DataFrame:
    """Read a match table from a SQLite file in parallel rowid ranges, as :func:`scan_matches` does.

    The table is read with the declared match schema (its rowid stands in
    for a missing ``match_id``); the file must be on a path every executor
    can read.
    """
    from courtline.sources.sqlite import read_sqlite_table

    df = read_sqlite_table(spark, path, table, MATCH_SCHEMA, partitions)
    check_columns(df.schema, REQUIRED_MATCH_COLUMNS)
    return nan_to_null(df)
