"""Head-to-head records and group sizing, as partial aggregates.

Every operator here is a ``groupBy`` whose aggregates Spark combines map-side,
so a hot rivalry sends one partial row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.config import EMPTY_POSITIVE_WEIGHT, MIN_SPLITTABLE_WEIGHT, SURFACES
from courtline.functions.names import model_key
from courtline.operators.pairs import valid_pair
from courtline.session import cut_lineage

GROUP = ("player_1", "player_2", "surface")


def on_modelled_surface(labelled: DataFrame, surface_col: str = "surface") -> DataFrame:
    """Rows whose lower-cased surface is exactly clay, grass or hard, with ``surface`` lower-cased."""
    return (labelled.withColumn("surface", F.lower(surface_col))
            .where(F.col("surface").isin(*SURFACES)))


def record_counts(rows: DataFrame, keys) -> DataFrame:
    """meetings, wins_1 (label 1) and wins_2 (label 0) per key."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("label") == 1).alias("wins_1"),
        F.count_if(F.col("label") == 0).alias("wins_2"),
    )


def head_to_head(labelled: DataFrame) -> DataFrame:
    """Every pair's record on each modelled surface (all pairs, self-matches included)."""
    return record_counts(on_modelled_surface(labelled), GROUP)


def class_weight(records: DataFrame) -> DataFrame:
    """The default profile's positive-row weight: meetings / (2 * wins_1), or 1.5 without wins."""
    weight = F.try_divide(F.col("meetings").cast("double"), (F.col("wins_1") * 2).cast("double"))
    return records.withColumn("pos_weight", F.coalesce(weight, F.lit(EMPTY_POSITIVE_WEIGHT)))


def top_rivalries(labelled: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most played valid pairs over all surfaces with their records.

    Ranked by meetings descending, then player_1, player_2 ascending. The
    top-k is a global limit over the per-pair aggregate (one row per pair),
    which Spark evaluates with a per-partition top-k before a single merge.
    """
    counts = record_counts(labelled.where(valid_pair()), ["player_1", "player_2"])
    order = [F.desc("meetings"), F.asc("player_1"), F.asc("player_2")]
    top = counts.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "player_1", "player_2", "meetings", "wins_1", "wins_2")


def group_sizes(training: DataFrame) -> DataFrame:
    """Rows and class balance of every training group (training rows as input)."""
    return training.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("wins_1"),
        F.count_if(F.col("label") == 0).alias("wins_2"),
    )


def full_weight(n="n_rows", wins_1="wins_1", wins_2="wins_2"):
    """Total weight of a group in the default profile."""
    return F.when(F.col(wins_1) == 0, F.col(n).cast("double")).otherwise(
        F.col(n).cast("double") / 2 + F.col(wins_2))


def training_plan(training: DataFrame) -> DataFrame:
    """Size every group before training: rows, balance, weight and the kind of fit per profile."""
    sizes = group_sizes(training)
    one_class = (F.col("wins_1") == 0) | (F.col("wins_2") == 0)
    return sizes.withColumn("full_weight", full_weight()).withColumns({
        "full_kind": F.when(one_class | (F.col("full_weight") < MIN_SPLITTABLE_WEIGHT), "constant")
                      .otherwise("boosted"),
        "fast_kind": F.when(one_class | (F.col("n_rows") < MIN_SPLITTABLE_WEIGHT), "constant")
                      .otherwise("boosted"),
    })


def constant_models(training: DataFrame) -> DataFrame:
    """Closed-form models of groups too small or one-sided to split, for both profiles.

    A group gets a ``full`` row when it is one-class or its total weight is
    under 8, with base_prob = (n/2) / (n/2 + wins_2), or 0 without wins; a
    ``fast`` row when it is one-class or has under 8 rows, with base_prob =
    wins_1 / n.
    """
    plan = training_plan(training)
    n = F.col("n_rows").cast("double")
    full = plan.where(F.col("full_kind") == "constant").select(
        *GROUP, F.lit("full").alias("profile"), "n_rows", "wins_1",
        F.when(F.col("wins_1") == 0, F.lit(0.0))
         .otherwise((n / 2) / (n / 2 + F.col("wins_2"))).alias("base_prob"))
    fast = plan.where(F.col("fast_kind") == "constant").select(
        *GROUP, F.lit("fast").alias("profile"), "n_rows", "wins_1",
        (F.col("wins_1") / n).alias("base_prob"))
    return full.unionByName(fast)


def head_to_head_by_year(labelled: DataFrame) -> DataFrame:
    """Every pair's record per season over all surfaces: how a rivalry evolves.

    The season is the year of ``tourney_date`` (``yyyymmdd``); undated
    matches form a NULL season. A partial aggregate on (pair, season).
    """
    season = (F.col("tourney_date") / 10000).cast("int").alias("season")
    return record_counts(labelled.select("player_1", "player_2", season, "label"),
                         ["player_1", "player_2", "season"])


def player_records(labelled: DataFrame) -> DataFrame:
    """Each player's matches, wins and losses per modelled surface, over every opponent.

    Every named match counts once for each side (one scan, ``inline`` of the
    two sides); a self-match counts as one win and one loss for that player.
    A partial aggregate, so a prolific player costs one row per map task.
    """
    sides = F.array(
        F.struct(F.col("winner_name").alias("player"), F.lit(1).alias("won")),
        F.struct(F.col("loser_name").alias("player"), F.lit(0).alias("won")))
    rows = on_modelled_surface(labelled).select("surface", F.inline(sides))
    return rows.groupBy("player", "surface").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("won") == 1).alias("wins"),
        F.count_if(F.col("won") == 0).alias("losses"))


def player_names(labelled: DataFrame) -> DataFrame:
    """Every distinct lower-cased player name of named matches, from one scan of both sides."""
    return labelled.select(F.explode(F.array("winner_name", "loser_name")).alias("player")).distinct()


def player_roster(labelled: DataFrame) -> DataFrame:
    """Every distinct lower-cased player name of named matches, with its sorted position.

    Positions come from a range-partitioned sort plus per-partition offsets,
    so no single task sorts the whole roster.
    """
    return dense_positions(player_names(labelled), "player")


def dense_positions(df: DataFrame, col: str) -> DataFrame:
    """Add ``position`` (1-based, INT) in ascending order of a unique column.

    Sorting by ``col`` range-partitions the rows; each partition's offset is
    the number of rows in earlier partitions, summed from per-partition
    counts (one small row per partition).
    """
    # Materialised once so the partition numbering is the same for both uses below.
    with_pid = cut_lineage(df.orderBy(col).withColumn("_pid", F.spark_partition_id()))
    local = with_pid.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)))
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(col, (F.col("_off") + F.col("_local")).cast("int").alias("position"))


def model_keys(records: DataFrame) -> DataFrame:
    """The file-style label of every group's model."""
    return records.select(*GROUP, model_key(*GROUP).alias("model_key"))
