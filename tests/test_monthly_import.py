"""Imports month by month leave what one load of all rows so far would build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import rows
from rookery.plans import loading
from rookery.plans import monthly_import as mi
from rookery.schemas import FEEDS
from rookery.sources.feeds import read_feed


def _loaded(feeds):
    players = loading.load_players(feeds("player_lists"))
    return {"players": players, "rankings": loading.load_rankings(feeds("rating_lists"), players),
            "tournaments": loading.load_tournaments(feeds("tournament_lists")),
            "registrations": loading.load_registrations(feeds("registration_lists")), "games": loading.load_games(feeds("game_lists"))}


def test_each_run_equals_a_full_load(spark, data_root, scratch):
    feeds = lambda name: read_feed(spark, f"{data_root}/odd", name)
    months = mi.arrival_months(feeds)
    # A few runs are compared, the last one included; each builds on all runs before it.
    compared = {months[1], months[len(months) // 2], months[-1]}
    for period in months:
        mi.import_month(spark, feeds, scratch, period)
        if period in compared:
            so_far = lambda name: feeds(name).filter(F.year("received_at") * 12 + F.month("received_at") <= period)
            # Ids given to games without one may differ.
            plain = lambda df: df.withColumn("game_id", F.when(F.col("game_id") < given, F.col("game_id"))) if "game_id" in df.columns else df
            got, given = mi.imported_tables(spark, scratch), mi.ASSIGNED_ID_BASE
            assert got["games"].count() == got["games"].select("game_id").distinct().count()
            for name, want in _loaded(so_far).items():
                if name == "games":
                    largest = so_far("game_lists").agg(F.max("game_id")).first()[0] or 0
                    want = want.withColumn("game_id", F.when(F.col("game_id") <= largest, F.col("game_id")))
                assert rows(plain(got[name]).collect()) == rows(want.select(*got[name].columns).collect()), (name, period)
            sizes = mi.import_report(spark, scratch).filter(F.col("year") * 12 + F.col("month") == period).select("table_name", "row_count")
            assert dict(sizes.collect()) == {name: table.count() for name, table in got.items()}, period
    report = rows(mi.import_report(spark, scratch).collect())
    assert len(report) == 5 * len(months)
    mi.import_month(spark, feeds, scratch, months[0])
    assert rows(mi.import_report(spark, scratch).collect()) == report


def test_late_rows_move_ranked_rows_down(spark):
    columns = "player_id long, rating int, elo_rapid int, elo_blitz int, month int, year int, received_at timestamp_ntz, line_id long"
    on = lambda day: dt.datetime(2024, 3, day)
    # Shared ratings, missing ratings, a copied line, a rating that only late rows have and a corrected player.
    held = [(p, 2000 + p % 4 if p % 5 else None, p, None, 1 + p % 2, 2024, on(1), p) for p in range(1, 60, 2) for _ in range(1 + (p == 7))]
    late = [(p, rating, None, p, 1 + p % 2, 2024, on(2), 100 + p) for p in (0, 7, 20, 31, 99) for rating in (2002, None, 2500) for _ in range(1 + (p == 20))]
    held, late = (spark.createDataFrame(r, columns) for r in (held, late))
    got = loading.with_new_rows(loading.ranked_history(held), late)
    want = loading.ranked_history(held.unionByName(late))
    assert rows(got.select(*want.columns).collect()) == rows(want.collect())


def test_a_run_sorts_only_months_that_are_new(spark, scratch, monkeypatch):
    on = lambda month, day: dt.datetime(2024, month, day)
    of = lambda feed, *found: spark.createDataFrame([tuple(row.get(f) for f in FEEDS[feed].fieldNames()) for row in found], FEEDS[feed])
    rating = lambda line, player, month, received: {
        "player_id": player, "list_date": dt.date(2024, month, 1), "elo_standard": 2000 + player, "received_at": received, "line_id": line}
    feeds = {name: of(name) for name in mi.SOURCES} | {
        "player_lists": of("player_lists", *[{"list_date": dt.date(2024, 1, 1), "idx": p, "player_id": p, "nom": f"P{p}", "received_at": on(1, 1)} for p in (1, 2, 3)]),
        "rating_lists": of("rating_lists", rating(1, 1, 1, on(1, 2)), rating(2, 3, 1, on(1, 2)), rating(3, 1, 2, on(2, 2)), rating(4, 2, 1, on(2, 3)))}
    ranked = []

    def ranked_history(history, **options):
        ranked.append({(r.player_id, r.month) for r in history.collect()})
        return loading.ranked_history(history, **options)

    monkeypatch.setattr(mi, "ranked_history", ranked_history)
    mi.import_new_months(spark, feeds.get, scratch)
    assert ranked == [{(1, 1), (3, 1)}, {(1, 2)}]
    got = mi.imported_tables(spark, scratch)["rankings"].select("month", "rank", "player_id").collect()
    assert rows(got) == [(1, 1, 3), (1, 2, 2), (1, 3, 1), (2, 1, 1)]
    sizes = mi.import_report(spark, scratch).filter("month = 2").select("table_name", "row_count").collect()
    assert dict(sizes) == {"players": 3, "rankings": 4, "tournaments": 0, "registrations": 0, "games": 0}
