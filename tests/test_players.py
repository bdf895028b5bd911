"""Players over all their opponents, against plain Python."""

import collections
import re

import pytest

from courtline import jobs
from courtline.config import MATCH_SCHEMA
from courtline.plans import players


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def made_up(spark, *rows):
    """Made-up matches: winner, loser and their ids."""
    return spark.createDataFrame([{"match_id": i, "winner_name": w, "loser_name": l, "winner_id": a, "loser_id": b}
                                  for i, (w, l, a, b) in enumerate(rows)], MATCH_SCHEMA)


def test_a_busy_player_s_opponents_are_paired_in_blocks(spark, small):
    curated = jobs.curate_matches(spark, small)
    rows = lambda df: sorted((r.player_1, r.player_2, r.opponents, round(r.share_1, 9), round(r.share_2, 9), r.meetings) for r in df.collect())
    assert rows(players.common_opponents(curated, block=3)) == rows(players.common_opponents(curated))


def test_misspelt_names(spark, data_root):
    slips = [("José Núñez", "Anna Lee", 1, 2)] * 5 + [("Jose Nunez", "Anna Lee", 1, 2), ("José Núñe", "Ana Le", None, 2),
             ("Anna Lea", "Bo", 9, None), ("Bo", "Al", None, None), ("Bob", "", None, 4), ("Bo", None, 1, 1), ("osé Núñez!", "Bo", 3, 1)]
    for matches in (made_up(spark, *slips), jobs.read_matches(spark, f"{data_root}/sf0.01")):
        count, ids = collections.Counter(), collections.defaultdict(set)
        for r in matches.select("winner_name", "loser_name", "winner_id", "loser_id").collect():
            if r.winner_name is not None and r.loser_name is not None:
                for name, i in ((r.winner_name.lower(), r.winner_id), (r.loser_name.lower(), r.loser_id)):
                    if name:
                        count[name] += 1
                        ids[name] |= {i} - {None}
        want = []
        for name, n in count.items():
            found = [(edits(name, other), -m, other) for other, m in count.items() if m > n and abs(len(name) - len(other)) < 3
                     and (ids[name] & ids[other] or not ids[name] or not ids[other])]
            found = [f for f in found if f[0] <= 2]
            if found:
                e, m, other = min(found)
                want.append((name, n, other, -m, e, bool(ids[name] & ids[other])))
        assert sorted(map(tuple, players.misspelt_names(matches).collect())) == sorted(want) and want


def test_players_are_known_by_ids_and_names(spark, small):
    chain = [("Ana", "Bea", 1, 2), ("ANA ", "Cy", 3, None), (None, "Bea", 3, 2), (None, None, None, 7), ("", "Bee", 1, 2), ("Bee", "Ana", 2, None)]
    for matches in (made_up(spark, *chain), jobs.read_matches(spark, small)):
        rows = [(r.match_id, [(re.sub(r"\\s+", " ", n).strip().lower() or None if n is not None else None, i) for n, i in (
            (r.winner_name, r.winner_id), (r.loser_name, r.loser_id))]) for r in matches.collect()]
        group = {}
        for name, i in [s for _, sides in rows for s in sides]:
            a, b = group.setdefault(("n", name), {("n", name)}), group.setdefault(("i", i), {("i", i)})
            if name is not None and i is not None and a is not b:
                a |= b
                group.update(dict.fromkeys(b, a))
        count = collections.Counter(name for _, sides in rows for name, _ in sides if name)

        def player(name, i):
            key = ("n", name) if name else ("i", i)
            names = [n for kind, n in group[key] if kind == "n" and n] if key != ("i", None) else []
            return min(names, key=lambda n: (-count[n], n), default=None)

        want = [(m, player(*w), player(*l), sum(not n and player(n, i) is not None for n, i in (w, l))) for m, (w, l) in rows]
        assert sorted(map(tuple, players.identify_players(matches).collect())) == sorted(want)
