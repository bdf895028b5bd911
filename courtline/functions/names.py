"""Column expressions for names, pairs and display text.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_name(col) -> Column:
    """Lower-case a name by the Unicode default case mapping; never trims."""
    return F.lower(_c(col))


def first_player(a, b) -> Column:
    """The smaller of two names in code-point order (the pair's player 1)."""
    return F.least(_c(a), _c(b))


def second_player(a, b) -> Column:
    """The larger of two names in code-point order (the pair's player 2)."""
    return F.greatest(_c(a), _c(b))


def pair_key(player_1="player_1", player_2="player_2") -> Column:
    """One order-independent value naming a pair: struct(player_1, player_2)."""
    return F.struct(_c(player_1).alias("player_1"), _c(player_2).alias("player_2"))


def display_name(col) -> Column:
    """First character upper-cased, every other character lower-cased ('ana ruiz' -> 'Ana ruiz')."""
    s = _c(col)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substr(s, F.lit(2))))


def percent_text(col) -> Column:
    """A percentage with two decimals and a '%' sign, no grouping ('12.12%', '100.00%').

    ``format_number`` rounds half to even on the exact binary value, so 12.125
    gives '12.12'; its grouping commas are removed.
    """
    return F.concat(F.regexp_replace(F.format_number(_c(col), 2), ",", ""), F.lit("%"))


def model_key(player_1="player_1", player_2="player_2", surface="surface") -> Column:
    """Label of a pair-and-surface model: the three parts joined by '_'.

    Names containing '_' can make two groups share a label, so it never
    identifies a row.
    """
    return F.concat_ws("_", _c(player_1), _c(player_2), _c(surface))
