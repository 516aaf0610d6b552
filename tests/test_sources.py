"""CSV reads and table publication round trips."""

from __future__ import annotations

import datetime as dt
import os

from rookery.plans import loading
from rookery.plans.loading import load_players
from rookery.plans.stats import column_profile
from rookery.schemas import GAMES_CSV, PLAYERS, PLAYERS_CSV, RATINGS_CSV, REGISTRATIONS_CSV, TOURNAMENTS_CSV
from rookery.sources.csv import (
    csv_multi_scan, csv_scan, feed_from_csv, game_lists_from_csv, player_lists_from_csv, rating_lists_from_csv,
    registration_lists_from_csv, tournament_lists_from_csv,
)
from rookery.sources.tables import current_version, publish_tables, read_published


def test_csv_position_binding_and_dirty_numbers(spark, scratch):
    path = os.path.join(scratch, "march.csv")
    # Made-up rating lines: CRLF line ends, float ratings, blank and broken cells.
    with open(path, "w", newline="") as f:
        f.write("id,when,std,rapid,blitz\r\n")
        f.write("101,2025-03-01,2654.0, 2600.0 ,\r\n")
        f.write("102,2025-03-01,2500,,abc\r\n")
    rows = csv_scan(spark, path, RATINGS_CSV).collect()
    assert [(r.player_id, r.date, r.elo_standard, r.elo_rapid, r.elo_blitz) for r in rows] == [
        (101, "2025-03-01", "2654.0", " 2600.0 ", None), (102, "2025-03-01", "2500", None, "abc")]


def test_all_csv_layouts_reach_the_load_jobs(spark, scratch):
    # Made-up lines: quotes and a comma in a cell, CRLF ends, an id too long for a double, broken and empty cells.
    texts = {
        "ratings": "a,b,c,d,e\r\n9007199254740993,2025-03-01,2654.0,2600d, 2500 \r\n5,2025-03-01,2700,,\r\n",
        "tournaments": 'a,b,c,d,e,f\r\n7,"Open ""A"", Lyon",Lyon,FRA,2025-03-01,2025-03-09\r\n8,Blitz,,,2025-04-01,\r\n',
        "registrations": "a,b,c,d,e,f\n7,5,2025-02-01,1,0,1\n7,6,,,1,false\n",
        "games": "a,b,c,d,e,f,g\n1,7,2025-03-02,5,6,0.5-0.5,Classique\n,7,2025-03-03,6,,*,\n1,7,2025-03-02,5,6,1-0,Classique\n",
    }
    layouts = {"ratings": RATINGS_CSV, "tournaments": TOURNAMENTS_CSV, "registrations": REGISTRATIONS_CSV, "games": GAMES_CSV}
    raw = {}
    for name, text in texts.items():
        with open(os.path.join(scratch, f"{name}.csv"), "w", newline="") as f:
            f.write(text)
        raw[name] = csv_scan(spark, os.path.join(scratch, f"{name}.csv"), layouts[name])
    day = dt.date
    got = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    players = spark.createDataFrame([(i, "P", None, None, None, None, None, None, None) for i in (5, 9007199254740993)], PLAYERS)
    assert got(loading.load_rankings(rating_lists_from_csv(raw["ratings"]), players)) == [
        (5, 2700, None, None, 1, 3, 2025), (9007199254740993, 2654, None, 2500, 2, 3, 2025)]
    assert got(loading.load_tournaments(tournament_lists_from_csv(raw["tournaments"]))) == [
        (7, 'Open "A", Lyon', "Lyon", "FRA", day(2025, 3, 1), day(2025, 3, 9)), (8, "Blitz", None, None, day(2025, 4, 1), None)]
    assert got(loading.load_registrations(registration_lists_from_csv(raw["registrations"]))) == [
        (7, 5, day(2025, 2, 1), 1, 0, True), (7, 6, None, None, 1, False)]
    assert got(loading.load_games(game_lists_from_csv(raw["games"]))) == [
        (1, 7, day(2025, 3, 2), 5, 6, "1/2-1/2", "Classique", None, None, None),
        (2, 7, day(2025, 3, 3), 6, None, "*", None, None, None, None)]


def test_csv_multi_scan_keeps_file_order(spark, scratch):
    paths = []
    for i, rating in enumerate(["2000", "2100"]):
        path = os.path.join(scratch, f"list{i}.csv")
        with open(path, "w") as f:
            f.write("player_id,date,elo_standard,elo_rapid,elo_blitz\n")
            f.write(f"7,2025-0{i + 3}-01,{rating},,\n")
        paths.append(path)
    rows = sorted(csv_multi_scan(spark, paths, RATINGS_CSV).collect(), key=lambda r: r.source_order)
    assert [(r.source_order, r.elo_standard) for r in rows] == [(0, "2000"), (1, "2100")]
    backwards = csv_multi_scan(spark, paths[::-1], RATINGS_CSV)
    assert {(r.source_order, r.elo_standard) for r in backwards.collect()} == {(1, "2000"), (0, "2100")}
    assert backwards._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1


def test_publish_and_read_back(spark, scratch):
    players = spark.createDataFrame(
        [(1, "Zoë, Ana", "GM", "", 2700, None, None, 1999, "F"),
         (2, None, None, None, None, None, None, None, None)], PLAYERS)
    root = os.path.join(scratch, "warehouse")
    first = publish_tables(spark, {"players": players}, root)
    second = publish_tables(spark, {"players": players.filter("player_id = 1")}, root)
    assert current_version(spark, root) == second != first
    back = read_published(spark, root, "players", PLAYERS).collect()
    assert [tuple(r) for r in back] == [(1, "Zoë, Ana", "GM", "", 2700, None, None, 1999, "F")]
    old = read_published(spark, root, "players", PLAYERS, version=first)
    assert old.count() == 2


def test_player_csv_files_first_file_wins(spark, scratch):
    header = "idx,fide_id,nom,titre,sexe,pays,age,annee_naissance,elo_standard,elo_rapid,elo_blitz\n"
    # Made-up player lines for two monthly files; player 5 changes rating between them.
    march = header + "1,5,\"Doe, Jo\",GM,M,ABC,30.0,1995.0,2654.0,2600.0,\n2,6,,,F,,,,1500,,\n"
    april = header + "1,5,\"Doe, Jo\",GM,M,ABC,30.0,1995.0,2700.0,,\n2,6,\"Roe, Al\",,F,,,,1510,,\n"
    paths = []
    for name, text in (("march.csv", march), ("april.csv", april)):
        path = os.path.join(scratch, name)
        with open(path, "w") as f:
            f.write(text)
        paths.append(path)
    raw = csv_multi_scan(spark, paths, PLAYERS_CSV)
    lists = player_lists_from_csv(raw, ["2025-03-01", "2025-04-01"])
    got = {r.player_id: (r.name, r.rating, r.elo_rapid, r.birth_year)
           for r in load_players(lists).collect()}
    assert got == {5: ("Doe, Jo", 2654, 2600, 1995), 6: ("Roe, Al", 1510, None, None)}


def test_csv_cells_survive_line_breaks_quotes_and_blanks(spark, scratch):
    # Made-up tournaments; the second file has CRLF line ends and announces tournament 1 again.
    first, second = os.path.join(scratch, "first.csv"), os.path.join(scratch, "second.csv")
    with open(first, "w", newline="") as f:
        f.write('a,b,c,d,e,f\n1,"Open\n""A"", é ", Lyon ,,2025-03-01,\n2,"",x,FRA,2025-03-01,2025-03-02\n')
    with open(second, "w", newline="") as f:
        f.write('a,b,c,d,e,f\r\n1,Late,,,2025-04-01,\r\n3,"two\nlines",,,2025-04-01,\r\n')
    got = loading.load_tournaments(feed_from_csv(spark, "tournament_lists", [first, second])).collect()
    assert {r.tournament_id: tuple(r)[1:4] for r in got} == {
        1: ('Open\n"A", é ', " Lyon ", ""), 2: ("", "x", "FRA"), 3: ("two\nlines", "", "")}


def test_column_profile_counts_exact_values(spark):
    table = spark.createDataFrame([(10, "é", None, True), (10, "e", None, False), (-3, None, None, None)],
                                  "n long, word string, nothing string, flag boolean")
    assert {tuple(r) for r in column_profile(table).collect()} == {
        ("n", 3, 2, 6), ("word", 2, 2, 2), ("nothing", 0, 0, 0), ("flag", 2, 2, 9)}
