"""Corrected games and standings, and players registered twice."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata

import pytest

from rookery import jobs
from rookery.operators.appearances import appearances
from rookery.plans import corrections
from rookery.plans.register import same_person
from rookery.schemas import GAMES, PLAYERS

DAY = dt.date(2025, 3, 1)


def _games(spark, rows):
    return spark.createDataFrame([(i, t, DAY, w, b, r, "Blitz", None, None, None) for i, t, w, b, r in rows], GAMES)


def _players(spark, rows):
    return spark.createDataFrame([(i, name, None, None, 2000, None, None, year, "M") for i, name, year in rows], PLAYERS)


def test_a_correction_changes_the_standings_of_others(spark):
    players = _players(spark, [(i, f"P{i}", None) for i in range(1, 5)])
    old = _games(spark, [(1, 7, 1, 2, "1-0"), (2, 7, 2, 3, "1-0"), (3, 8, 1, 4, "1-0"), (4, 9, 1, 2, "1-0"), (5, None, 1, 2, "1-0")])
    new = _games(spark, [(1, 7, 1, 2, "1-0"), (2, 7, 2, 3, "0-1"), (3, 8, 1, 4, "1-0"), (5, None, 1, 2, "1-0")])
    changes = corrections.game_changes(old, new)
    assert {(r.game_id, r.old.result, r.new and r.new.result) for r in changes.collect()} == {(2, "1-0", "0-1"), (4, "1-0", None)}
    found = {(r.tournament_id, r.player_id): tuple(r)[2:] for r in corrections.changed_standings(players, old, new, changes).collect()}
    # In tournament 7 player 1 loses the tie-break points of having beaten player 2, who now has none.
    assert found == {(7, 1): (1.0, 1.0, 1, 1.0, 0.0, 1), (7, 2): (1.0, 0.0, 2, 0.0, 0.0, 3), (7, 3): (0.0, 0.0, 3, 1.0, 0.0, 1),
                     (9, 1): (1.0, 0.0, 1, None, None, None), (9, 2): (0.0, 0.0, 2, None, None, None)}


def plain_name(name):
    letters = unicodedata.normalize("NFD", name.lower())
    return re.sub(r"\s+", " ", "".join(c for c in letters if not unicodedata.combining(c))).strip()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_pairs(rows):
    rows = sorted((i, plain_name(name), year) for i, name, year in rows)
    found = set()
    for k, (i, name, year) in enumerate(rows):
        for j, other, other_year in rows[k + 1:]:
            if name and other and abs(len(name) - len(other)) <= 2 and (year is None or other_year is None or year == other_year):
                if (distance := edits(name, other)) <= 2:
                    found.add((i, j, distance))
    return found


def test_names_at_most_two_edits_apart(spark, data_root):
    # Made-up names.
    rows = [(1, "Müller, Jo", 1990), (2, "muller,  jo ", None), (3, "Muler, Jo", 1990), (4, "Mullers, Joe", 1991), (5, "Mulle, J", 1990), (6, "Ng", None),
            (7, "N", 1990), (8, "", None), (9, "  ", None), (10, "Ångström, Å", 1950), (11, "Angstrom, A", 1950), (12, "Øst, Bo", None), (13, "Ost, Bo", None),
            (14, "ab", 1), (15, "ba", 1), (16, "Muller, Jo", 1990), (17, "uMller, Jo", 1990)]
    assert {tuple(r) for r in same_person(_players(spark, rows)).collect()} == plain_pairs(rows)
    feed = os.path.join(data_root, "sf0.01")
    rows = [(r.player_id, r.name, r.birth_year) for r in jobs.load_players(spark, feed).collect()]
    found = [tuple(r) for r in jobs.same_person(spark, feed).collect()]
    assert set(found) == plain_pairs(rows) and len(set(found)) == len(found)
