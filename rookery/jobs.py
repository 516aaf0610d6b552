"""Runnable jobs: each takes a SparkSession and the folder of raw feeds.

These are the entry points a scheduler or notebook calls. Each reads the
feeds it needs with their declared schemas, rebuilds the loaded tables
lazily, and returns the job's result DataFrame. Jobs that change tables also
write the new state under the warehouse folder (see ``rookery.session``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.operators.appearances import appearances as _appearances
from rookery.operators.materialize import materialize
from rookery.plans import activity
from rookery.plans import archive as ar
from rookery.plans import elo
from rookery.plans import game_ratings as gr
from rookery.plans import corrections, forecast
from rookery.plans import games as g
from rookery.plans import history as hi
from rookery.plans import integrity as ig
from rookery.plans import leaderboards as lb
from rookery.plans import loading
from rookery.plans import maintenance as mt
from rookery.plans import monthly_import as mi
from rookery.plans import outcome, pools, register, sketches, strength, strict
from rookery.plans import reports as rp
from rookery.plans import stats as st
from rookery.plans.views import register_views as _register_views
from rookery.schemas import DELETIONS_LOG, TABLES
from rookery.session import new_run_location, warehouse_dir
from rookery.sources.csv import feed_from_csv
from rookery.sources.feeds import read_feed
from rookery.sources.tables import current_tables, publish_tables
from rookery.streaming import games as stream_games
from rookery.streaming import late_games as stream_late
from rookery.streaming import ratings as stream_ratings
from rookery.streaming import release as stream_release

AS_OF = "2025-05-01"
CUTOFF = "2025-01-01 00:00:00"


def players_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loading.load_players(read_feed(spark, feed_dir, "player_lists"))


def stored_players(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The players table, written once, for joins with raw games.

    Spark can split such a join where one player has a large share of the
    games only if the players are not computed inside the same plan.
    """
    return materialize(players_table(spark, feed_dir))


def rankings_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loading.load_rankings(read_feed(spark, feed_dir, "rating_lists"),
                                 players_table(spark, feed_dir))


def history_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The rating history without ranks, for jobs that need none."""
    return loading.rating_history(read_feed(spark, feed_dir, "rating_lists"), players_table(spark, feed_dir))


def tournaments_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loading.load_tournaments(read_feed(spark, feed_dir, "tournament_lists"))


def stored_tournaments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The tournaments table, written once, for joins with raw games or registrations; as for ``stored_players``."""
    return materialize(tournaments_table(spark, feed_dir))


def registrations_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loading.load_registrations(read_feed(spark, feed_dir, "registration_lists"))


def games_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return loading.load_games(read_feed(spark, feed_dir, "game_lists"))


def appearances_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _appearances(games_table(spark, feed_dir))


# Load jobs.
def load_players(spark, feed_dir):
    """Players table: first list row with a name per player, text kept exactly."""
    return players_table(spark, feed_dir)


def load_rankings(spark, feed_dir):
    """Monthly rating history of known players, ranked within each month."""
    return rankings_table(spark, feed_dir)


def load_tournaments(spark, feed_dir):
    """Tournaments table: the earliest announcement of each id."""
    return tournaments_table(spark, feed_dir)


def load_registrations(spark, feed_dir):
    """Typed copy of every registration line."""
    return registrations_table(spark, feed_dir)


def load_games(spark, feed_dir):
    """Games table: first report per id, missing ids assigned, draws spelled one way."""
    return games_table(spark, feed_dir)


def appearances(spark, feed_dir):
    """Each game from each player's side, with the outcome from that side."""
    return appearances_table(spark, feed_dir)


# Game analyses.
def player_score(spark, feed_dir):
    """Lifetime wins, draws and losses of every player."""
    return g.player_score(players_table(spark, feed_dir), appearances_table(spark, feed_dir))


def player_score_lookup(spark, feed_dir, player_id=None):
    """Lifetime record of one player (by default the most active one)."""
    return g.player_score_lookup(players_table(spark, feed_dir), appearances_table(spark, feed_dir),
                                 player_id)


def tournament_performance(spark, feed_dir):
    """Mean points per game of each known player in each tournament."""
    return g.tournament_performance(players_table(spark, feed_dir), appearances_table(spark, feed_dir))


def top_performers(spark, feed_dir, tournament_id=1, k=10):
    """Best mean scores within one tournament."""
    return g.top_performers(players_table(spark, feed_dir), appearances_table(spark, feed_dir),
                            tournament_id, k)


def tournament_standings(spark, feed_dir):
    """Points, Sonneborn-Berger tie-break and rank in every tournament."""
    return g.tournament_standings(players_table(spark, feed_dir), appearances_table(spark, feed_dir))


def standings_for_tournament(spark, feed_dir, tournament_id=1):
    """Standings of one tournament in rank order."""
    return g.standings_for_tournament(players_table(spark, feed_dir),
                                      appearances_table(spark, feed_dir), tournament_id)


def head_to_head(spark, feed_dir):
    """Win, draw and loss record of every pair that met."""
    return g.head_to_head(games_table(spark, feed_dir)).drop("_games")


def head_to_head_lookup(spark, feed_dir, a=None, b=None):
    """Record of one pair (by default the most-played pair)."""
    return g.head_to_head_lookup(games_table(spark, feed_dir), a, b)


def recent_form(spark, feed_dir, n=5):
    """Letters of each player's five most recent results, newest first."""
    return g.recent_form(appearances_table(spark, feed_dir), n)


def recent_form_lookup(spark, feed_dir, player_id=None):
    """Recent form of one named player (by default the most active one)."""
    return g.recent_form_lookup(players_table(spark, feed_dir), appearances_table(spark, feed_dir),
                                player_id)


def performance_rating(spark, feed_dir):
    """Tournament performance rating of each known player against rated opponents."""
    return g.performance_rating(players_table(spark, feed_dir), appearances_table(spark, feed_dir))


def tournament_crosstable(spark, feed_dir):
    """Games and points of each player against each opponent in every tournament."""
    return g.tournament_crosstable(appearances_table(spark, feed_dir))


def buchholz(spark, feed_dir):
    """Buchholz tie-break of each known player in every tournament."""
    return g.buchholz(players_table(spark, feed_dir), appearances_table(spark, feed_dir))


# Leaderboards.


def top_players(spark, feed_dir, k=10):
    """The k highest standard ratings."""
    return lb.top_players(players_table(spark, feed_dir), k)


def top_women(spark, feed_dir, k=10):
    """The k highest standard ratings among women."""
    return lb.top_women(players_table(spark, feed_dir), k)


def top_men(spark, feed_dir, k=10):
    """The k highest standard ratings among men."""
    return lb.top_men(players_table(spark, feed_dir), k)


def top_juniors(spark, feed_dir, as_of=AS_OF, k=5):
    """The best players under twenty."""
    return lb.top_juniors(players_table(spark, feed_dir), as_of, k=k)


def top_blitz(spark, feed_dir, k=10):
    """The k highest blitz ratings."""
    return lb.top_blitz(players_table(spark, feed_dir), k)


def top_rapid(spark, feed_dir, k=10):
    """The k highest rapid ratings."""
    return lb.top_rapid(players_table(spark, feed_dir), k)


def country_top(spark, feed_dir):
    """The best-rated player of every country value."""
    return lb.country_top(players_table(spark, feed_dir))


def top_country_leaders(spark, feed_dir, k=20):
    """The strongest national leaders."""
    return lb.top_country_leaders(players_table(spark, feed_dir), k)


# Statistics.
def title_counts(spark, feed_dir):
    """Number of players per title."""
    return st.title_counts(players_table(spark, feed_dir))


def average_age(spark, feed_dir, as_of=AS_OF):
    """Mean age of players with a known birth year."""
    return st.average_age(players_table(spark, feed_dir), as_of)


def result_distribution(spark, feed_dir):
    """Number of games per result token."""
    return st.result_distribution(games_table(spark, feed_dir))


def country_average(spark, feed_dir):
    """Mean standard rating per country."""
    return st.country_average(players_table(spark, feed_dir))


def strong_countries(spark, feed_dir, min_avg=2400):
    """Countries whose mean rating reaches a threshold."""
    return st.strong_countries(players_table(spark, feed_dir), min_avg)


def rating_percentile(spark, feed_dir, k=20):
    """Percentile of the top-rated players within all players."""
    return st.rating_percentile(players_table(spark, feed_dir), k)


def age_buckets(spark, feed_dir, as_of=AS_OF):
    """Number of players per ten-year age band."""
    return st.age_buckets(players_table(spark, feed_dir), as_of)


# Rating history.
def latest_rankings(spark, feed_dir):
    """Each player's rows from their newest rating month."""
    return hi.latest_rankings(rankings_table(spark, feed_dir))


def top_latest(spark, feed_dir, k=20):
    """Leaderboard by each player's newest listed rating."""
    return hi.top_latest(rankings_table(spark, feed_dir), players_table(spark, feed_dir), k)


def rating_diff(spark, feed_dir):
    """Rating change between every earlier and later month of each player."""
    return hi.rating_diff(history_table(spark, feed_dir), players_table(spark, feed_dir))


def rank_diff(spark, feed_dir):
    """Rank change between consecutive months of the same year."""
    return hi.rank_diff(rankings_table(spark, feed_dir), players_table(spark, feed_dir))


def fast_risers(spark, feed_dir, min_gain=50, min_places=10):
    """Month pairs with a large gain in both rating and rank."""
    return hi.fast_risers(rankings_table(spark, feed_dir), players_table(spark, feed_dir),
                          min_gain, min_places)


def rating_volatility(spark, feed_dir):
    """Spread of each known player's month-to-month rating changes."""
    return hi.rating_volatility(history_table(spark, feed_dir), players_table(spark, feed_dir))


def yearly_progress(spark, feed_dir):
    """Best and lowest rating of each player per year, and the range."""
    return hi.yearly_progress(history_table(spark, feed_dir))


def top_progress(spark, feed_dir, year=2025, k=10):
    """Players with the widest rating range in one year."""
    return hi.top_progress(history_table(spark, feed_dir), players_table(spark, feed_dir), year, k)


def monthly_summary(spark, feed_dir):
    """Per month: players rated, mean and top rating, newcomers."""
    return hi.monthly_summary(history_table(spark, feed_dir))


# The archive.
def duplicate_pgns(spark, feed_dir):
    """Games whose move text was imported more than once."""
    return ar.duplicate_pgns(games_table(spark, feed_dir))


def opening_book(spark, feed_dir, depth=10):
    """How often each sequence of first moves was played, and how it scored."""
    return ar.opening_book(games_table(spark, feed_dir), depth)


def player_history(spark, feed_dir):
    """Who held which name, title and federation from when to when."""
    return ar.player_history(read_feed(spark, feed_dir, "player_lists"))


# Integrity.
def validate_game_registrations(spark, feed_dir):
    """Games whose two players are not both registered."""
    return ig.validate_game_registrations(games_table(spark, feed_dir),
                                          registrations_table(spark, feed_dir))


def invalid_results(spark, feed_dir):
    """Games whose result is not one of the three allowed tokens."""
    return ig.invalid_results(games_table(spark, feed_dir))


def games_outside_dates(spark, feed_dir):
    """Games played outside their tournament's dates."""
    return ig.games_outside_dates(games_table(spark, feed_dir), stored_tournaments(spark, feed_dir))


def key_violations(spark, feed_dir):
    """Counts of duplicate keys and dangling references per table."""
    return ig.key_violations(stored_players(spark, feed_dir), history_table(spark, feed_dir),
                             stored_tournaments(spark, feed_dir),
                             registrations_table(spark, feed_dir), games_table(spark, feed_dir))


def feed_quality(spark, feed_dir):
    """Counts of dirty raw-feed rows by rule, before loading."""
    return ig.feed_quality(read_feed(spark, feed_dir, "player_lists"),
                           read_feed(spark, feed_dir, "rating_lists"),
                           read_feed(spark, feed_dir, "tournament_lists"),
                           read_feed(spark, feed_dir, "registration_lists"),
                           read_feed(spark, feed_dir, "game_lists"),
                           players_table(spark, feed_dir))


# Reports.
def player_profile(spark, feed_dir):
    """One summary row per player: record, activity, latest month, form."""
    return rp.player_profile(players_table(spark, feed_dir), history_table(spark, feed_dir),
                             appearances_table(spark, feed_dir))


def tournament_report(spark, feed_dir):
    """One summary row per tournament: size, draw rate, winner, integrity counts."""
    return rp.tournament_report(tournaments_table(spark, feed_dir), games_table(spark, feed_dir),
                                appearances_table(spark, feed_dir), players_table(spark, feed_dir),
                                registrations_table(spark, feed_dir))


def _rating_histories(spark, feed_dir):
    return materialize(gr.rating_histories(read_feed(spark, feed_dir, "rating_lists"), players_table(spark, feed_dir)))


def rating_at_game(spark, feed_dir):
    """Both players' ratings in force on the day of each game."""
    return gr.rating_at_game(games_table(spark, feed_dir), _rating_histories(spark, feed_dir))


def title_norms(spark, feed_dir):
    """Title norms that players earned in classical tournaments."""
    return gr.title_norms(games_table(spark, feed_dir), _rating_histories(spark, feed_dir), players_table(spark, feed_dir))


def fair_play_screen(spark, feed_dir):
    """Each player's tournament score next to what the ratings predict."""
    return gr.fair_play_screen(games_table(spark, feed_dir), _rating_histories(spark, feed_dir))


def rating_forecast(spark, feed_dir, cutoff="2024-11-01"):
    """Forecast every player's standard rating half a year ahead; the model is kept under the warehouse folder."""
    courses = materialize(forecast.rating_courses(read_feed(spark, feed_dir, "rating_lists"), stored_players(spark, feed_dir)))
    model = forecast.fit_forecast(courses, cutoff)
    if model:
        model.write().save(new_run_location(warehouse_dir(spark), "rating_forecast"))
    return forecast.rating_forecast(courses, cutoff, model)


def unbeaten_runs(spark, feed_dir):
    """Each player's longest run of games without a loss."""
    return activity.unbeaten_runs(appearances_table(spark, feed_dir))


def activity_cube(spark, feed_dir):
    """Games and active players by zone, country, time control and year, with subtotals."""
    return activity.activity_cube(games_table(spark, feed_dir), stored_players(spark, feed_dir), read_feed(spark, feed_dir, "federations"))


def player_retention(spark, feed_dir):
    """Of the players who began in a month, how many played in each later month."""
    return activity.player_retention(appearances_table(spark, feed_dir))


def country_report(spark, feed_dir, as_of=AS_OF):
    """One summary row per country: federation, size, level, titles, juniors, leader."""
    return rp.country_report(players_table(spark, feed_dir),
                             read_feed(spark, feed_dir, "federations"), as_of)


# Maintenance: each job writes the new state to a fresh version folder under
# the warehouse and returns its result read back from what was written.
def _publish(spark, job, tables, partition_by=None):
    root = f"{warehouse_dir(spark)}/{job}"
    return publish_tables(spark, tables, root, partition_by)


RANKINGS_LAYOUT = {"rankings": ["year", "month"]}


def _read(spark, version, name):
    return spark.read.parquet(f"{version}/{name}")


def _all_tables(spark, feed_dir):
    players = players_table(spark, feed_dir)
    return {
        "players": players,
        "rankings": loading.load_rankings(read_feed(spark, feed_dir, "rating_lists"), players),
        "tournaments": tournaments_table(spark, feed_dir),
        "registrations": registrations_table(spark, feed_dir),
        "games": games_table(spark, feed_dir),
    }


def bulk_load(spark, feed_dir, as_of=AS_OF):
    """Full refresh: build and publish the five tables together, then register the views."""
    version = _publish(spark, "bulk_load", _all_tables(spark, feed_dir), RANKINGS_LAYOUT)
    published = {name: _read(spark, version, name).select(*TABLES[name].fieldNames())
                 for name in TABLES}
    _register_views(spark, published, as_of)
    counts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in published.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


def load_csv_files(spark, files):
    """Full refresh from CSV files: build and publish the five tables together, and profile each of their columns.

    ``files`` maps each feed to its files or folders of part files, in load order.
    """
    feeds = {name: feed_from_csv(spark, name, paths) for name, paths in files.items()}
    players = materialize(loading.load_players(feeds["player_lists"]))
    version = _publish(spark, "load_csv_files", {
        "players": players,
        "rankings": loading.load_rankings(feeds["rating_lists"], players),
        "tournaments": loading.load_tournaments(feeds["tournament_lists"]),
        "registrations": loading.load_registrations(feeds["registration_lists"]),
        "games": loading.load_games(feeds["game_lists"])}, RANKINGS_LAYOUT)
    profiles = [st.column_profile(_read(spark, version, name).select(*schema.fieldNames())).select(F.lit(name).alias("table_name"), "*")
                for name, schema in TABLES.items()]
    return reduce(DataFrame.unionByName, profiles)


def register_views(spark, feed_dir, as_of=AS_OF):
    """Register the tables and analyses as views and return their names; a view runs when it is read."""
    names = _register_views(spark, _all_tables(spark, feed_dir), as_of)
    return spark.sql("SELECT explode(array({})) AS view_name".format(", ".join(f"'{name}'" for name in names)))


def _split_by_cutoff(df, column, cutoff=CUTOFF):
    limit = F.lit(cutoff).cast("timestamp_ntz")
    return df.filter(F.col(column) < limit), df.filter(F.col(column) >= limit)


def strict_load(spark, feed_dir):
    """Build and publish the five tables from lines that break no rule, with the refused lines and their rules."""
    players, tournaments = stored_players(spark, feed_dir), stored_tournaments(spark, feed_dir)
    ratings = materialize(strict.judged_ratings(read_feed(spark, feed_dir, "rating_lists"), players))
    registrations = materialize(strict.judged_registrations(read_feed(spark, feed_dir, "registration_lists"), players, tournaments))
    accepted = lambda lines: lines.filter("rule is null")
    reports = read_feed(spark, feed_dir, "game_lists")
    games = materialize(strict.judged_games(reports, players, tournaments,
                                            materialize(accepted(registrations).select("tournament_id", "player_id"))))
    refused = [lines.filter("rule is not null").select(F.lit(name).alias("table_name"), "line_id", "rule")
               for name, lines in (("rankings", ratings), ("registrations", registrations), ("games", games))]
    version = _publish(spark, "strict_load", {
        "players": players, "rankings": loading.load_rankings(accepted(ratings), players), "tournaments": tournaments,
        "registrations": loading.load_registrations(accepted(registrations)), "games": loading.load_games(strict.accepted_games(reports, games)),
        "quarantine": reduce(DataFrame.union, refused)}, RANKINGS_LAYOUT)
    return _read(spark, version, "quarantine")


def corrected_standings(spark, feed_dir):
    """Apply corrected reports and tournament deletions to the games, log each change, and show whose standing changes."""
    players, reports = stored_players(spark, feed_dir), read_feed(spark, feed_dir, "game_lists")
    deleted = mt.requested_tournament_deletions(tournaments_table(spark, feed_dir), read_feed(spark, feed_dir, "removal_requests"))
    old = materialize(loading.load_games(reports))
    new = materialize(loading.load_games(reports, corrected=True).join(deleted.select("tournament_id"), "tournament_id", "left_anti").select(*old.columns))
    version = _publish(spark, "corrected_standings", {"games": new, "game_changes": corrections.game_changes(old, new)})
    return corrections.changed_standings(players, old, new, _read(spark, version, "game_changes"))


def same_person(spark, feed_dir):
    """Players who may stand in the register twice, under two ids."""
    return register.same_person(players_table(spark, feed_dir))


def monthly_archive(spark, feed_dir, as_of=AS_OF):
    """Snapshot players missing from the as_of month into the history, once."""
    players = players_table(spark, feed_dir)
    rankings = loading.load_rankings(read_feed(spark, feed_dir, "rating_lists"), players)
    archived = materialize(hi.monthly_archive(players, rankings, as_of))
    version = _publish(spark, "monthly_archive", {"archived": archived, "rankings": rankings.unionByName(archived)},
                       RANKINGS_LAYOUT)
    return _read(spark, version, "archived")


def rating_sync(spark, feed_dir, cutoff=CUTOFF):
    """Copy newly arrived monthly ratings to players; older months never win."""
    players = players_table(spark, feed_dir)
    rows = loading.ranked_rating_rows(read_feed(spark, feed_dir, "rating_lists"), players)
    old_rows, new_rows = _split_by_cutoff(rows, "received_at", cutoff)
    synced = mt.rating_sync(players, old_rows, new_rows)
    version = _publish(spark, "rating_sync", {
        "players": synced.drop("synced"),
        "rankings": rows.select(*TABLES["rankings"].fieldNames()),
        "sync_flags": synced.select("player_id", "synced")}, RANKINGS_LAYOUT)
    return (_read(spark, version, "players").join(_read(spark, version, "sync_flags"), "player_id")
            .select("player_id", "rating", "synced"))


def delete_tournaments_audited(spark, feed_dir, as_of=AS_OF):
    """Delete requested tournaments and log each deletion."""
    remaining, log_rows = mt.delete_tournaments_audited(
        tournaments_table(spark, feed_dir), read_feed(spark, feed_dir, "removal_requests"),
        as_of, spark.createDataFrame([], DELETIONS_LOG))
    version = _publish(spark, "delete_tournaments_audited",
                       {"tournaments": remaining, "deletions_log": log_rows})
    return _read(spark, version, "deletions_log")


def cascade_delete(spark, feed_dir, as_of=AS_OF):
    """Delete requested tournaments with their registrations and games."""
    tournaments = tournaments_table(spark, feed_dir)
    registrations = registrations_table(spark, feed_dir)
    games = games_table(spark, feed_dir)
    requests = read_feed(spark, feed_dir, "removal_requests")
    after = mt.cascade_delete(tournaments, registrations, games, requests)
    _, log_rows = mt.delete_tournaments_audited(tournaments, requests, as_of,
                                                spark.createDataFrame([], DELETIONS_LOG))
    version = _publish(spark, "cascade_delete", {**after, "deletions_log": log_rows})
    return _rows_removed(spark, version, {"tournaments": tournaments, "registrations": registrations, "games": games})


def _rows_removed(spark, version, before):
    """Per table, its rows before and after a deletion that ``version`` holds."""
    parts = []
    for name, df in before.items():
        n_before = df.agg(F.count(F.lit(1)).cast("long")).scalar()
        n_after = _read(spark, version, name).agg(F.count(F.lit(1)).cast("long")).scalar()
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"), n_before.alias("rows_before"),
            (n_before - n_after).alias("rows_removed"), n_after.alias("rows_after")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def cascade_delete_players(spark, feed_dir):
    """Delete the players that removal requests name, with their rankings, registrations and games."""
    before = {name: df for name, df in _all_tables(spark, feed_dir).items() if name != "tournaments"}
    after = mt.cascade_delete_players(*before.values(), read_feed(spark, feed_dir, "removal_requests"))
    version = _publish(spark, "cascade_delete_players", after, RANKINGS_LAYOUT)
    # Counting needs no ranks, so the history is not numbered a second time.
    return _rows_removed(spark, version, before | {"rankings": history_table(spark, feed_dir)})


def purge_orphan_players(spark, feed_dir):
    """Remove players with neither rating history nor games."""
    players = players_table(spark, feed_dir)
    rankings = loading.rating_history(read_feed(spark, feed_dir, "rating_lists"), players)
    kept, removed = mt.purge_orphan_players(players, rankings, games_table(spark, feed_dir))
    version = _publish(spark, "purge_orphan_players", {"players": kept, "purged": removed})
    return _read(spark, version, "purged")


def seed_tournament(spark, feed_dir, tournament_id=30, k=8):
    """Register the k highest-rated players in a new tournament."""
    seeded = materialize(mt.seed_tournament(players_table(spark, feed_dir), tournament_id, k))
    version = _publish(spark, "seed_tournament", {
        "seeded": seeded, "registrations": registrations_table(spark, feed_dir).unionByName(seeded)})
    return _read(spark, version, "seeded")


def add_players(spark, feed_dir):
    """Admit new-player sign-ups, refusing null names and taken ids."""
    players = players_table(spark, feed_dir)
    decisions, new_players = mt.add_players(players, read_feed(spark, feed_dir, "player_signups"))
    version = _publish(spark, "add_players", {
        "players": players.unionByName(new_players), "signup_decisions": decisions})
    return _read(spark, version, "signup_decisions")


def add_tournaments(spark, feed_dir, cutoff=CUTOFF):
    """Append announced tournaments, refusing ids that exist."""
    lists = read_feed(spark, feed_dir, "tournament_lists")
    before, after = _split_by_cutoff(lists, "received_at", cutoff)
    state = loading.load_tournaments(before)
    decisions, new_rows = mt.add_tournaments(state, after)
    version = _publish(spark, "add_tournaments", {
        "tournaments": state.unionByName(new_rows), "announcement_decisions": decisions})
    return _read(spark, version, "announcement_decisions")


def adjust_ratings(spark, feed_dir):
    """Apply manual rating corrections to current ratings."""
    adjusted = mt.adjust_ratings(players_table(spark, feed_dir),
                                 read_feed(spark, feed_dir, "rating_adjustments"))
    version = _publish(spark, "adjust_ratings", {"players": adjusted})
    return _read(spark, version, "players").select("player_id", "rating")


def remove_registrations(spark, feed_dir):
    """Delete requested registrations."""
    remaining = mt.remove_registrations(registrations_table(spark, feed_dir),
                                        read_feed(spark, feed_dir, "removal_requests"))
    version = _publish(spark, "remove_registrations", {"registrations": remaining})
    return _read(spark, version, "registrations")


def add_game_batch(spark, feed_dir, cutoff=CUTOFF, as_of=AS_OF, strict=False):
    """Judge the game reports received from ``cutoff`` on against the state before it.

    With ``strict``, any rejected report raises before anything is written.
    """
    lists = read_feed(spark, feed_dir, "game_lists")
    before, batch = _split_by_cutoff(lists, "received_at", cutoff)
    players = players_table(spark, feed_dir)
    rankings = loading.load_rankings(read_feed(spark, feed_dir, "rating_lists"), players)
    result = mt.add_game_batch(loading.load_games(before), registrations_table(spark, feed_dir),
                               batch, players, rankings, as_of)
    if strict:
        refused = result["decisions"].filter(F.col("status") == "rejected").limit(1).count()
        if refused:
            raise ValueError("game batch has rejected reports; nothing was written")
    version = _publish(spark, "add_game_batch", result, RANKINGS_LAYOUT)
    return _read(spark, version, "decisions")


def _archived_month(tables, _, as_of):
    new_rows = hi.monthly_archive(tables["players"], tables["rankings"], as_of)
    return {"rankings": tables["rankings"].unionByName(new_rows)}


def _admitted_players(tables, feed, _):
    decisions, new_players = mt.add_players(tables["players"], feed("player_signups"))
    return {"players": tables["players"].unionByName(new_players),
            "refused_signups": decisions.filter(F.col("status") == "rejected")}


def _deleted_tournaments(tables, feed, as_of):
    requests = feed("removal_requests")
    spark = requests.sparkSession
    log = tables["deletions_log"] if "deletions_log" in tables else spark.createDataFrame([], DELETIONS_LOG)
    _, log_rows = mt.delete_tournaments_audited(tables["tournaments"], requests, as_of, log)
    return mt.cascade_delete(tables["tournaments"], tables["registrations"], tables["games"], requests) | {
        "deletions_log": log.unionByName(log_rows)}


# Each step takes the current tables, a feed reader and the day, and returns the tables that it changes.
STATE_STEPS = {
    "add_players": _admitted_players,
    "seed_tournament": lambda tables, feed, as_of: {
        "registrations": tables["registrations"].unionByName(mt.seed_tournament(tables["players"]))},
    "adjust_ratings": lambda tables, feed, as_of: {"players": mt.adjust_ratings(tables["players"], feed("rating_adjustments"))},
    "remove_registrations": lambda tables, feed, as_of: {
        "registrations": mt.remove_registrations(tables["registrations"], feed("removal_requests"))},
    "cascade_delete": _deleted_tournaments,
    "monthly_archive": _archived_month,
}


def change_state(spark, feed_dir, state, job, as_of=AS_OF):
    """Run one maintenance job on the tables published under ``state`` and publish what it changes there in one step."""
    changed = STATE_STEPS[job](current_tables(spark, state), lambda name: read_feed(spark, feed_dir, name), as_of)
    publish_tables(spark, changed, state)


def maintenance_run(spark, feed_dir, state=None, as_of=AS_OF):
    """Load all tables, then run the maintenance jobs one after another on them; report the sizes after each step."""
    state = state or new_run_location(warehouse_dir(spark), "maintenance_run")
    publish_tables(spark, _all_tables(spark, feed_dir), state)
    reports = []
    for step, job in enumerate(["bulk_load", *STATE_STEPS, "monthly_archive"]):
        if step:
            change_state(spark, feed_dir, state, job, as_of)
        tables = current_tables(spark, state)
        sizes = [tables[name].agg(F.count(F.lit(1)).cast("long")).scalar().alias(name) for name in TABLES]
        total = tables["players"].agg(F.sum("rating").cast("long")).scalar().alias("rating_total")
        reports.append(spark.range(1).select(F.lit(step).alias("step"), F.lit(job).alias("job"), *sizes, total))
    return reduce(lambda a, b: a.unionByName(b), reports)


def monthly_import(spark, feed_dir, root=None):
    """Take in the feeds month by month, in the order in which their rows arrived; report the tables' sizes after each run.

    A later call with the same ``root`` takes in only the months that have come since.
    """
    root = root or new_run_location(warehouse_dir(spark), "monthly_import")
    mi.import_new_months(spark, lambda name: read_feed(spark, feed_dir, name), root)
    return mi.import_report(spark, root)


def monthly_elo(spark, feed_dir):
    """Compute the monthly rating lists from the games, and carry the newest ratings over to the players."""
    root = new_run_location(warehouse_dir(spark), "monthly_elo")
    players = stored_players(spark, feed_dir)
    history, newest = elo.rate_months(games_table(spark, feed_dir), players, f"{root}/rating_history")
    publish_tables(spark, {"players": elo.with_newest_ratings(players, newest)}, root)
    return history


# Graph, sketches and models.
def player_pools(spark, feed_dir):
    """Pools of players connected through games."""
    return pools.player_pools(games_table(spark, feed_dir))


def approx_distinct_opponents(spark, feed_dir):
    """Number of different opponents of each player."""
    return sketches.approx_distinct_opponents(appearances_table(spark, feed_dir))


def approx_monthly_active(spark, feed_dir):
    """Estimated distinct active players per month of play."""
    return sketches.approx_monthly_active(appearances_table(spark, feed_dir))


def approx_rating_quantiles(spark, feed_dir):
    """Approximate rating quartiles per country."""
    return sketches.approx_rating_quantiles(players_table(spark, feed_dir))


def strength_fit(spark, feed_dir):
    """Strengths fitted to all game outcomes, anchored to listed ratings."""
    return strength.fit_strengths(games_table(spark, feed_dir), players_table(spark, feed_dir))


def outcome_model(spark, feed_dir, split_date=CUTOFF):
    """Train an outcome model on earlier games and score later ones."""
    path = new_run_location(warehouse_dir(spark), "outcome_model")
    return outcome.outcome_model(games_table(spark, feed_dir), stored_players(spark, feed_dir),
                                 split_date, path)


# Streaming jobs: each runs its stream over everything that has arrived in the
# feed and returns the resulting table. ``root`` holds progress and results:
# a later call with the same root reads only what has arrived since. Without
# one, the job starts anew in a fresh folder.
def _stream_root(spark, job, root):
    return root or new_run_location(warehouse_dir(spark), job)


def _feed_pattern(name):
    """Matches the feed itself, be it one file or a folder of part files."""
    return f"{name}.parque[t]"


def _ingest(spark, feed_dir, job, root):
    return stream_games.run_game_ingest(spark, feed_dir, _stream_root(spark, job, root), _feed_pattern("game_lists"))


def stream_game_ingest(spark, feed_dir, root=None):
    """Stream game reports into the games table."""
    return _ingest(spark, feed_dir, "stream_game_ingest", root).games(spark)


def stream_live_standings(spark, feed_dir, root=None):
    """Stream running points and games per tournament and player."""
    return _ingest(spark, feed_dir, "stream_live_standings", root).standings(spark)


def stream_daily_activity(spark, feed_dir, root=None):
    """Stream games and draws per playing day and time control."""
    return _ingest(spark, feed_dir, "stream_daily_activity", root).activity(spark)


def stream_late_games(spark, feed_dir, root=None):
    """Stream reports that arrive more than a week after play."""
    root = _stream_root(spark, "stream_late_games", root)
    return stream_late.read_late_games(
        spark, stream_late.run_late_games(spark, feed_dir, root, _feed_pattern("game_lists")))


def stream_game_release(spark, feed_dir, root=None):
    """Stream game reports that wait until both players' registrations have arrived."""
    root = _stream_root(spark, "stream_game_release", root)
    return stream_release.read_released_games(spark, stream_release.run_game_release(
        spark, feed_dir, root, _feed_pattern("game_lists"), _feed_pattern("registration_lists")))


def stream_rating_sync(spark, feed_dir, root=None):
    """Stream current ratings from arriving rating rows."""
    players = players_table(spark, feed_dir)
    root = _stream_root(spark, "stream_rating_sync", root)
    out = stream_ratings.run_rating_sync(spark, feed_dir, players, root, _feed_pattern("rating_lists"))
    current = stream_ratings.latest_updates(spark, out)
    publish_tables(spark, {"players": stream_ratings.players_with_current_ratings(players, current)},
                   root)
    return current
