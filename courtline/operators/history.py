"""A pair's running history: order, earlier meetings and wins, and its latest match.

History order within a pair is ``tourney_date`` ascending with NULL last, then
``match_id`` ascending, across all surfaces. Earlier rows of the same date
count as history; the row itself never does.

Skew: one rivalry may hold a large share of all rows, so no operator here
sorts a whole pair in one task. Running counts are computed in two levels:
a window inside blocks of one pair, date and ``match_id`` range (a block
holds at most ``2**ID_BLOCK_BITS`` rows because ids are unique), then an
exclusive running sum over the per-block totals, which are small, joined
back onto the rows. The latest row of a pair is a ``max_by`` aggregate, which
Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stand-in order key for an undated match: later than any INT date.
UNDATED_KEY = 1 << 31
# A block of one pair and date spans 2**20 consecutive match ids.
ID_BLOCK_BITS = 20

PAIR = ("player_1", "player_2")


def date_key(col="tourney_date") -> Column:
    """Order key of a date with NULL sorting after every date."""
    return F.coalesce(F.col(col).cast("long"), F.lit(UNDATED_KEY).cast("long"))


def history_order() -> Column:
    """Struct whose natural order is history order (for ``max_by``/``min_by``)."""
    return F.struct(date_key().alias("d"), F.col("match_id").alias("m"))


def pair_history(labelled: DataFrame) -> DataFrame:
    """Add ``prior_meetings``, ``prior_wins_1`` and ``prior_wins_2`` (BIGINT) to labelled rows.

    ``labelled`` needs ``match_id``, ``player_1``, ``player_2``, ``label`` and
    ``tourney_date``. One output row per input row.
    """
    block = [*PAIR, "_dkey", "_blk"]
    keyed = labelled.withColumns({
        "_dkey": date_key(),
        "_blk": F.shiftright(F.col("match_id"), ID_BLOCK_BITS),
    })
    inside = Window.partitionBy(*block).orderBy("match_id")
    local = keyed.withColumns({
        "_pos": (F.row_number().over(inside) - 1).cast("long"),
        "_wins": F.coalesce(
            F.sum("label").over(inside.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).cast("long"),
    })
    totals = local.groupBy(*block).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("label").cast("long").alias("_w"))
    before = (Window.partitionBy(*PAIR).orderBy("_dkey", "_blk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *block,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long").alias("_off_n"),
        F.coalesce(F.sum("_w").over(before), F.lit(0)).cast("long").alias("_off_w"),
    )
    joined = local.join(offsets, block)
    meetings = F.col("_off_n") + F.col("_pos")
    wins_1 = F.col("_off_w") + F.col("_wins")
    return (joined
            .withColumns({"prior_meetings": meetings, "prior_wins_1": wins_1})
            .withColumn("prior_wins_2", F.col("prior_meetings") - F.col("prior_wins_1"))
            .drop("_dkey", "_blk", "_pos", "_wins", "_off_n", "_off_w"))


def prior_win_rate(with_history: DataFrame) -> DataFrame:
    """Add ``prior_win_rate_1``: earlier wins over earlier meetings, 0.0 at a first meeting."""
    rate = F.try_divide(F.col("prior_wins_1").cast("double"), F.col("prior_meetings").cast("double"))
    return with_history.withColumn("prior_win_rate_1", F.coalesce(rate, F.lit(0.0)))


def order_history(labelled: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based place of each row in its pair's history."""
    return pair_history(labelled).withColumn("position", F.col("prior_meetings") + 1)


def latest_rows(rows: DataFrame, keys, columns) -> DataFrame:
    """The latest row (history order) of every key group, with the given columns.

    A ``max_by`` aggregate: partial results are combined before the shuffle,
    so a hot group sends one row per map task.
    """
    cols = [c for c in columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), history_order()).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_for_pair(rows: DataFrame, columns=("match_id", "tourney_date", "surface")) -> DataFrame:
    """Each pair's most recent match on any surface (the default profile's scored row)."""
    return latest_rows(rows, list(PAIR), columns)


def latest_on_surface(rows: DataFrame, surface_col: str = "surface",
                      columns=("match_id", "tourney_date")) -> DataFrame:
    """Each pair's most recent match per surface (the fast profile's scored row)."""
    return latest_rows(rows, [*PAIR, surface_col], columns)
