"""Matchup requests: checking them, repeating them per surface and saying why one has no answer.

A request names two players as typed. Names are lower-cased (never trimmed)
and sorted, so the order asked never matters. Requests are answered per
distinct group, then joined back, so a group asked many times is computed
once; a hot group on the request side is a skewed join key that adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.config import SURFACES
from courtline.functions.names import first_player, normalize_name, second_player

STATUS_ORDER = ("invalid_request", "no_pair_history", "no_surface_history", "no_model", "ok")


def requested_pair(requests: DataFrame) -> DataFrame:
    """Add ``player_1``/``player_2`` (NULL when either name is NULL) and ``valid``."""
    a, b = normalize_name("name_a"), normalize_name("name_b")
    both = a.isNotNull() & b.isNotNull()
    return requests.withColumns({
        "player_1": F.when(both, first_player(a, b)),
        "player_2": F.when(both, second_player(a, b)),
        "valid": F.coalesce(both & (a != "") & (b != "") & (a != b), F.lit(False)),
    })


def expand_requests(requests: DataFrame) -> DataFrame:
    """Check each request and repeat it once per modelled surface (a generator, no shuffle)."""
    checked = requested_pair(requests)
    return checked.select(
        "request_id", F.explode(F.array(*[F.lit(s) for s in SURFACES])).alias("surface"),
        "player_1", "player_2", "valid")


def request_status(expanded: DataFrame, pairs: DataFrame, groups: DataFrame,
                   models: DataFrame | None = None, carry=()) -> DataFrame:
    """Add ``status``: the first reason a request and surface cannot be answered, else 'ok'.

    ``pairs`` holds the distinct pairs with any cleaned match, ``groups`` the
    distinct (pair, surface) with a match on that surface and ``models`` the
    distinct (pair, surface) with a stored model; each is joined on its key.
    Without ``models`` the 'no_model' check is skipped. ``carry`` names
    columns of ``groups`` (one row per group) to bring along in the same join.
    """
    pair_keys = ["player_1", "player_2"]
    group_keys = [*pair_keys, "surface"]
    out = (expanded
           .join(pairs.select(*pair_keys).distinct().withColumn("_has_pair", F.lit(True)),
                 pair_keys, "left")
           .join(groups.select(*group_keys, *carry).dropDuplicates(group_keys)
                 .withColumn("_has_group", F.lit(True)), group_keys, "left"))
    status = (F.when(~F.col("valid"), "invalid_request")
              .when(F.col("_has_pair").isNull(), "no_pair_history")
              .when(F.col("_has_group").isNull(), "no_surface_history"))
    if models is not None:
        out = out.join(models.select(*group_keys).distinct().withColumn("_has_model", F.lit(True)),
                       group_keys, "left")
        status = status.when(F.col("_has_model").isNull(), "no_model")
    return out.withColumn("status", status.otherwise("ok")).drop(
        "_has_pair", "_has_group", "_has_model")
