"""Row-level operators: cleaning names, ordering a pair, labelling and orienting.

Every operator here is a projection or filter made of built-in expressions,
so a chain of them compiles to one whole-stage-codegen span with no shuffle.
Input is a match table as returned by :func:`courtline.sources.matches.scan_matches`
(NaN already NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.config import MISSING_RANK, ORIENTED_STATS, PATTERN_COLUMNS
from courtline.functions.names import first_player, normalize_name, second_player


def drop_unnamed(matches: DataFrame) -> DataFrame:
    """Keep rows that name both players; empty strings count as names."""
    return matches.where(F.col("winner_name").isNotNull() & F.col("loser_name").isNotNull())


def normalize_names(matches: DataFrame) -> DataFrame:
    """Lower-case both names (Unicode default mapping, no trimming)."""
    return matches.withColumns({
        "winner_name": normalize_name("winner_name"),
        "loser_name": normalize_name("loser_name"),
    })


def canonical_pair(matches: DataFrame) -> DataFrame:
    """Drop unnamed rows, lower-case names and add ``player_1``, ``player_2`` and ``label``.

    ``player_1`` is the smaller lower-cased name in code-point order and
    ``label`` is 1 when the winner is ``player_1`` (a self-match gets 1).
    Null names are removed first because ``least`` would skip them.
    """
    named = normalize_names(drop_unnamed(matches))
    return named.withColumns({
        "player_1": first_player("winner_name", "loser_name"),
        "player_2": second_player("winner_name", "loser_name"),
    }).withColumn("label", (F.col("winner_name") == F.col("player_1")).cast("int"))


def valid_pair(player_1="player_1", player_2="player_2") -> Column:
    """A pair that can be asked about: two non-empty, different names."""
    p1, p2 = F.col(player_1), F.col(player_2)
    return p1.isNotNull() & p2.isNotNull() & (p1 != "") & (p2 != "") & (p1 != p2)


def oriented(label: Column, winner_value: Column, loser_value: Column) -> tuple[Column, Column]:
    """Side-1 and side-2 values: the winner's go to player 1 when label is 1, else the loser's."""
    won = label == 1
    return (F.when(won, winner_value).otherwise(loser_value),
            F.when(won, loser_value).otherwise(winner_value))


def impute_ranks(matches: DataFrame) -> DataFrame:
    """Fast profile: a missing rank becomes 999, every rank is truncated to INT."""
    def fill(c):
        # A double-to-int cast truncates toward zero (7.9 -> 7).
        return F.coalesce(F.col(c).try_cast("int"), F.lit(MISSING_RANK))
    return matches.withColumns({"winner_rank": fill("winner_rank"), "loser_rank": fill("loser_rank")})


def orient_stats(labelled: DataFrame, names=None) -> DataFrame:
    """Add ``<name>_1`` and ``<name>_2`` for the chosen statistics of :data:`ORIENTED_STATS`."""
    cols = {}
    for name, w, l in ORIENTED_STATS:
        if names is not None and name not in names:
            continue
        one, two = oriented(F.col("label"), F.col(w), F.col(l))
        cols[f"{name}_1"], cols[f"{name}_2"] = one, two
    return labelled.withColumns(cols)


def orient_by_pattern(labelled: DataFrame, columns=PATTERN_COLUMNS, old: str = "w_",
                      new: str = "l_") -> DataFrame:
    """Orient columns by finding each one's opposite through a name replacement.

    This is the fast profile's rule: the opposite of ``c`` is ``c`` with
    ``old`` replaced by ``new``. Where that changes nothing (the ``l_``
    columns, ``winner_age``, ``loser_age``) both sides get ``c`` itself.
    """
    cols = {}
    for c in columns:
        opposite = c.replace(old, new)
        one, two = oriented(F.col("label"), F.col(c), F.col(opposite))
        cols[f"{c}_1"], cols[f"{c}_2"] = one, two
    return labelled.withColumns(cols)
