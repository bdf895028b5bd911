"""A SQLite match table read in rowid ranges equals the same table read from Parquet."""

import os
import sqlite3

import pandas as pd

from compare import diff, rows_of_spark
from courtline.config import MATCH_SCHEMA
from courtline.sources.matches import nan_to_null, scan_sqlite_matches
from courtline.sources.sqlite import read_sqlite_table


def write_sqlite(pdf: pd.DataFrame, path: str, table: str) -> None:
    with sqlite3.connect(path) as con:
        pdf.to_sql(table, con, index=False)


def test_parallel_read_equals_parquet(spark, small, scratch):
    parquet = os.path.join(small, "matches.parquet")
    db = os.path.join(scratch, "tennis.sqlite")
    # A SQLite copy of the test table; SQLite keeps NaN as NULL.
    write_sqlite(pd.read_parquet(parquet), db, "matches")
    got = read_sqlite_table(spark, db, "matches", MATCH_SCHEMA, partitions=4)
    assert got.rdd.getNumPartitions() == 4
    assert not diff(rows_of_spark(scan_sqlite_matches(spark, db)), rows_of_spark(got))
    want = nan_to_null(spark.read.parquet(parquet))
    assert not diff(rows_of_spark(got), rows_of_spark(want))


def test_rowid_stands_in_for_a_missing_match_id(spark, small, scratch):
    pdf = pd.read_parquet(os.path.join(small, "matches.parquet")).sort_values("match_id")
    db = os.path.join(scratch, "plain.sqlite")
    write_sqlite(pdf.drop(columns=["match_id"]), db, "matches")
    got = read_sqlite_table(spark, db, "matches", MATCH_SCHEMA, partitions=3)
    ids = sorted(r.match_id for r in got.select("match_id").collect())
    assert ids == list(range(1, len(pdf) + 1))
