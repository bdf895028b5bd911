"""Data-quality counts over a raw match table, before anything is cleaned or trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.config import SURFACES


def match_quality_report(raw: DataFrame) -> DataFrame:
    """One row counting rows the jobs drop, cannot model or may double count.

    Everything except ``repeated_rows`` is one aggregate over the scan.
    ``repeated_rows`` groups rows by every column except ``match_id``
    (grouping treats NULL as equal to NULL and NaN as equal to NaN) and counts
    all but the first row of each group.
    """
    doubles = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.DoubleType)]
    w, l = F.col("winner_name"), F.col("loser_name")
    surface = F.lower("surface")
    any_nan = F.lit(False)
    for c in doubles:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(w.isNull() | l.isNull()).alias("null_name_rows"),
        F.count_if(F.coalesce(w == "", F.lit(False)) | F.coalesce(l == "", F.lit(False)))
         .alias("empty_name_rows"),
        F.count_if(w.isNotNull() & l.isNotNull() & (F.lower(w) == F.lower(l))).alias("self_match_rows"),
        F.count_if(F.col("tourney_date").isNull()).alias("null_date_rows"),
        F.count_if(surface.isNull() | ~surface.isin(*SURFACES)).alias("unmodelled_rows"),
        F.count_if(any_nan).alias("nan_rows"),
    )
    others = [c for c in raw.columns if c != "match_id"]
    repeats = (raw.groupBy(*others).agg(F.count(F.lit(1)).alias("_n"))
               .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_rows")))
    return counts.crossJoin(repeats)
