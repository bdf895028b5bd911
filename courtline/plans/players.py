"""Players over all their opponents: streaks, common opponents, misspelt names and who is who."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.names import normalize_name
from courtline.operators import history
from courtline.operators.links import components
from courtline.operators.pairs import drop_unnamed
from courtline.plans.curate import one_spelling
from courtline.session import written

#: Opponents of one player that are paired with each other in one go; those of busier players are cut into blocks.
BLOCK = 2_000
#: Edits that a slip in a name takes, at most.
SLIP = 2


def both_sides(*values: tuple[str, Column, Column]) -> Column:
    """An array of the winner's and the loser's value of each column, for ``inline``."""
    return F.array(F.struct(*[w.alias(name) for name, w, _ in values]), F.struct(*[l.alias(name) for name, _, l in values]))


def winning_streaks(curated: DataFrame) -> DataFrame:
    """Every player's longest run of wins, the earliest if several are as long, and the run they are on.

    ``curated`` are curated matches. Wins with equally many losses before them
    are one run, so the runs follow from running counts, which no task sorts a
    whole player for.
    """
    sides = curated.select("match_id", "tourney_date", F.inline(both_sides(
        ("player_1", F.col("winner_name"), F.col("loser_name")), ("label", F.lit(1), F.lit(0)))))
    # The history of a player against anyone is that of a pair with nobody in particular.
    rows = history.pair_history(sides.withColumn("player_2", F.lit("")))
    order = F.when(F.col("label") == 1, history.history_order())
    runs = rows.groupBy(F.col("player_1").alias("player"), F.col("prior_wins_2").alias("losses")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("label").alias("wins"), F.min(order).alias("first"), F.max(order).alias("last"))
    best = F.max_by(F.struct("wins", "first", "last"), F.struct("wins", -F.col("losses")))
    lost = F.sum(F.col("matches") - F.col("wins"))
    return runs.groupBy("player").agg(
        F.sum("matches").alias("matches"), best.alias("best"),
        F.when(F.max("losses") == lost, F.max_by("wins", "losses")).otherwise(0).alias("current")).select(
        "player", "matches", F.col("best.wins").alias("longest"), F.col("best.first.m").alias("first_match_id"),
        F.col("best.last.m").alias("last_match_id"), "current")


def common_opponents(curated: DataFrame, block: int = BLOCK) -> DataFrame:
    """Compare every two players through the opponents that both have played.

    ``curated`` are curated matches. Players meet in their opponents' lists,
    of which there is one row per two players however often they met. The list
    of a player with many opponents is cut into blocks, and every two blocks
    are paired in a place of their own.
    """
    met = written(curated.select(F.inline(both_sides(
        ("player", F.col("winner_name"), F.col("loser_name")), ("other", F.col("loser_name"), F.col("winner_name")),
        ("won", F.lit(1), F.lit(0))))).groupBy("player", "other").agg(
        F.count(F.lit(1)).alias("meetings"), F.avg("won").alias("share")), "opponents")
    blocks = written(met.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64("player"), F.col("blocks"))
    listed = met.join(blocks, "other").select("other", "player", "share", "blocks", own.alias("own"))
    # Every player stands in the row of their block and in its column; two blocks cross once.
    first = listed.select("other", F.col("player").alias("player_1"), F.col("share").alias("share_1"), F.col("own").alias("i"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"))
    second = listed.select("other", F.col("player").alias("player_2"), F.col("share").alias("share_2"), F.col("own").alias("j"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("i"))
    pairs = first.join(second, ["other", "i", "j"]).where("player_1 < player_2").groupBy("player_1", "player_2").agg(
        F.count(F.lit(1)).alias("opponents"), F.avg("share_1").alias("share_1"), F.avg("share_2").alias("share_2"))
    direct = met.select(F.col("player").alias("player_1"), F.col("other").alias("player_2"), "meetings")
    return pairs.join(direct, ["player_1", "player_2"], "left").withColumn("meetings", F.coalesce("meetings", F.lit(0)))


def _pieces(slip: int) -> tuple[Column, Column]:
    """The pieces of a name, and everything in a name that can be a piece of one at most ``slip`` edits away.

    A name is cut into one piece more than there are edits, so one piece of it
    stays whole, at most ``slip`` characters from its place.
    """
    size, k = F.char_length("name"), slip + 1

    def piece(length, i, shift):
        begin = F.floor(length * i / k)
        return F.struct(length.cast("int").alias("length"), F.lit(i).alias("i"),
                        (begin + shift + 1).cast("int").alias("at"), (F.floor(length * (i + 1) / k) - begin).cast("int").alias("n"))

    def text(places):
        inside = F.filter(places, lambda p: (p["at"] >= 1) & (p["at"] + p["n"] - 1 <= size))
        return F.array_distinct(F.transform(inside, lambda p: F.struct(
            p["length"].alias("length"), p["i"].alias("i"), F.substr(F.col("name"), p["at"], p["n"]).alias("piece"))))

    own = F.array(*[piece(size, i, 0) for i in range(k)])
    near = F.array(*[piece(size + more, i, shift) for more in range(-slip, slip + 1) for i in range(k) for shift in range(-slip, slip + 1)])
    return text(own), text(near)


def misspelt_names(matches: DataFrame, slip: int = SLIP) -> DataFrame:
    """Names that are probably slips for a more common one: at most ``slip`` edits away and not another player's.

    Names are compared only if they share a piece at nearly the same place,
    which all names within reach do.
    """
    named = drop_unnamed(matches).select(F.inline(both_sides(
        ("name", normalize_name("winner_name"), normalize_name("loser_name")), ("id", F.col("winner_id"), F.col("loser_id")))))
    names = written(named.where("name <> ''").groupBy("name").agg(
        F.count(F.lit(1)).alias("appearances"), F.collect_set("id").alias("ids")), "names")
    own, near = _pieces(slip)
    held = names.select(F.col("name").alias("intended"), F.col("appearances").alias("intended_appearances"),
                        F.col("ids").alias("other_ids"), F.inline(own))
    same_id = F.arrays_overlap("ids", "other_ids")
    edits = F.levenshtein("name", "intended", slip)
    found = names.select("name", "appearances", "ids", F.inline(near)).join(held, ["length", "i", "piece"]).where(
        (F.col("intended_appearances") > F.col("appearances"))
        & (same_id | (F.size("ids") == 0) | (F.size("other_ids") == 0))).withColumn("edits", edits).where("edits >= 0")
    order = F.struct("edits", -F.col("intended_appearances"), "intended")
    best = F.min_by(F.struct("intended", "intended_appearances", "edits", same_id.alias("same_id")), order)
    return found.groupBy("name", "appearances").agg(best.alias("best")).select("name", "appearances", "best.*")


def identify_players(matches: DataFrame) -> DataFrame:
    """Who played each match, from ids and names together.

    An id and a name on one side of a row belong to one person, and so does all
    that is linked through others. A person goes by the name found most often.
    """
    def side(who):
        name = one_spelling(f"{who}_name")
        return F.when(name != "", name), F.col(f"{who}_id").cast("string")

    (winner, winner_id), (loser, loser_id) = side("winner"), side("loser")
    # Names and ids are nodes of one kind: "n" and the name, or "i" and the id.
    sides = matches.select("match_id", F.inline(both_sides(
        ("side", F.lit("winner"), F.lit("loser")), ("name", winner, loser),
        ("by_name", F.concat(F.lit("n"), winner), F.concat(F.lit("n"), loser)),
        ("by_id", F.concat(F.lit("i"), winner_id), F.concat(F.lit("i"), loser_id)))))
    seen = written(sides.groupBy("by_id", "by_name", "name").agg(F.count(F.lit(1)).alias("n")), "seen")
    person = components(seen.select(F.col("by_id").alias("a"), F.col("by_name").alias("b")))
    nodes = seen.select(F.explode(F.array("by_id", "by_name")).alias("node")).where("node is not null").distinct()
    person = written(nodes.join(person, "node", "left").select("node", F.coalesce("label", "node").alias("person")), "persons")
    # Most often first, then the smallest name: the least of negative count and name
    named = seen.where("name is not null").join(person, seen["by_name"] == person["node"]).groupBy("person", "name").agg(
        F.sum("n").alias("n")).groupBy("person").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("player"))
    known = written(person.join(named, "person", "left").select("node", "player"), "players")
    return sides.withColumn("node", F.coalesce("by_name", "by_id")).join(known, "node", "left").groupBy("match_id").agg(
        F.max(F.when(F.col("side") == "winner", F.col("player"))).alias("winner_player"),
        F.max(F.when(F.col("side") == "loser", F.col("player"))).alias("loser_player"),
        F.count_if(F.col("name").isNull() & F.col("player").isNotNull()).cast("int").alias("restored"))
