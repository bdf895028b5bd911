"""One spelling per player, every match once, and unusable rows set aside.

Match tables hold the same player in several spellings and some matches twice,
which splits and inflates head-to-head records. Curating is a projection and
one partial aggregate, so a match loaded a million times costs one row per map
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.config import MATCH_SCHEMA

CURATED_TEXT = ("winner_name", "loser_name", "surface")


def one_spelling(col: str) -> Column:
    """Lower-cased text with single spaces between words and none at the ends (any Unicode white space)."""
    return F.lower(F.trim(F.regexp_replace(col, r"\p{IsWhite_Space}+", " ")))


def reason_to_set_aside() -> Column:
    """Why a row cannot count for a pair, or NULL."""
    winner, loser = F.col("winner_name"), F.col("loser_name")
    return (F.when(winner.isNull() | loser.isNull(), "missing_name")
            .when((winner == "") | (loser == ""), "empty_name")
            .when(winner == loser, "same_name"))


def curate_matches(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a match table into curated matches and rows set aside.

    Curated matches have the match columns and ``copies``, the rows that agree
    in everything but ``match_id``; the lowest id stays. Rows set aside have a
    ``reason``. Curating curated matches changes nothing but ``copies``.
    """
    columns = MATCH_SCHEMA.fieldNames()
    clean = matches.select(columns).withColumns({c: one_spelling(c) for c in CURATED_TEXT}).withColumn(
        "reason", reason_to_set_aside())
    once = clean.where("reason IS NULL").groupBy(*[c for c in columns if c != "match_id"]).agg(
        F.min("match_id").alias("match_id"), F.count(F.lit(1)).alias("copies"))
    return once.select(*columns, "copies"), clean.where("reason IS NOT NULL")


def write_curated(spark: SparkSession, matches: DataFrame, dest: str) -> DataFrame:
    """Write ``dest/matches`` and ``dest/set_aside`` and return the curated matches as written."""
    curated, set_aside = curate_matches(matches)
    set_aside.write.parquet(f"{dest}/set_aside")
    curated.write.parquet(f"{dest}/matches")
    return spark.read.schema(curated.schema).parquet(f"{dest}/matches")
