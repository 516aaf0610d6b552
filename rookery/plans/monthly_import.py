"""Bring the published tables up to date with one month's newly arrived feed rows.

Each run reads the month's rows and what they can change, and writes only
that: new tournaments, registrations and games are added as further folders,
and of the rankings only months that got rows are written. Their ranked
rows are moved down by the late rows before them, not sorted again. One row in
the log then names every folder of the new state, so all tables change
together and a run that fails leaves the last state in place.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.columns import period_index
from rookery.operators.dedup import first_per_key
from rookery.operators.materialize import discard, materialize
from rookery.plans.loading import (
    first_lines, game_columns, load_registrations, load_tournaments, named_players, ranked_history, rating_history,
    with_new_rows,
)
from rookery.schemas import FEEDS, TABLES
from rookery.session import new_run_location
from rookery.sources.tables import read_if_written, write_table

SOURCES = ["player_lists", "rating_lists", "tournament_lists", "registration_lists", "game_lists"]
#: A game reported without an id gets this number plus its line's, which no given id reaches.
ASSIGNED_ID_BASE = 1 << 62
#: A month that gets more new rows than this at one rating is sorted again, since merging compares each with the ranked rows there.
MOST_MERGED_AT_A_RATING = 1000
#: Rows that one task sorts to rank them.
ROWS_PER_SLICE = 50_000

_RUNS = ("period int, parts array<struct<name: string, period: int, path: string>>, "
         "sizes array<struct<table_name: string, row_count: bigint>>")
_more = lambda table, feed, *columns: T.StructType([*TABLES[table], *(FEEDS[feed][c] for c in columns)])
# Players and rankings keep what decides between their lines; ratings of unknown players wait.
_STORED = TABLES | {"players": _more("players", "player_lists", "list_date", "idx"),
                    "rankings": _more("rankings", "rating_lists", "received_at", "line_id"),
                    "waiting_ratings": FEEDS["rating_lists"]}


class Part(NamedTuple):
    """A folder that holds some or all rows of a table; of rankings, those of one month."""

    name: str
    period: int | None
    path: str


def arrival_months(feeds: Callable[[str], DataFrame]) -> list[int]:
    """The calendar months in which any feed delivered a row, as months since year 0."""
    month = period_index(F.year("received_at"), F.month("received_at")).alias("period")
    found = reduce(DataFrame.union, [feeds(name).select(month).distinct() for name in SOURCES])
    return [row.period for row in found.distinct().orderBy("period").collect()]


def _first_of(period: int):
    return F.make_date(F.lit((period - 1) // 12), F.lit((period - 1) % 12 + 1), F.lit(1)).cast("timestamp_ntz")


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_if_written(spark, f"{root}/_runs", spark.createDataFrame([], _RUNS).schema)


def _last_run(spark: SparkSession, root: str):
    return _runs(spark, root).orderBy(F.col("period").desc()).first()


def _read(spark: SparkSession, parts: list[Part], name: str, periods: set[int] | None = None) -> DataFrame:
    paths = [p.path for p in parts if p.name == name and (periods is None or p.period in periods)]
    return spark.read.schema(_STORED[name]).parquet(*paths) if paths else spark.createDataFrame([], _STORED[name])


def imported_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five tables as the last run left them."""
    last = _last_run(spark, root)
    parts = [Part(*p) for p in last.parts] if last else []
    return {name: _read(spark, parts, name).select(*schema.fieldNames()) for name, schema in TABLES.items()}


def import_new_months(spark: SparkSession, feeds: Callable[[str], DataFrame], root: str) -> None:
    """Run, in order, every month that has come since the last run."""
    last = _last_run(spark, root)
    months = [period for period in arrival_months(feeds) if not last or period > last.period]
    if not months:
        return
    def in_order_of_arrival(name: str) -> DataFrame:
        new = feeds(name).filter(F.col("received_at") >= _first_of(months[0]))
        return materialize(new.orderBy("received_at", "idx" if name == "player_lists" else "line_id"))

    # Sorted once, so that each run reads only the files and pages that hold its month, not whole feeds.
    with ThreadPoolExecutor(len(SOURCES)) as pool:
        sorted_feeds = dict(zip(SOURCES, pool.map(in_order_of_arrival, SOURCES)))
    for period in months:
        import_month(spark, sorted_feeds.get, root, period)
    discard(*sorted_feeds.values())


def import_month(spark: SparkSession, feeds: Callable[[str], DataFrame], root: str, period: int) -> None:
    """Take in the rows that arrived in one month. Months run in order; one that has run before changes nothing."""
    last = _last_run(spark, root)
    if last and last.period >= period:
        return
    parts = [Part(*p) for p in last.parts] if last else []
    sizes = dict.fromkeys(TABLES, 0) | {size.table_name: size.row_count for size in (last.sizes if last else [])}
    folder = new_run_location(root, "runs")
    arrived = {name: feeds(name).filter((F.col("received_at") >= _first_of(period)) & (F.col("received_at") < _first_of(period + 1)))
               for name in SOURCES}

    def held(name: str) -> list[Part]:
        return [p for p in parts if p.name == name]

    def write(name: str, rows: DataFrame) -> Part:
        write_table(rows, f"{folder}/{name}")
        return Part(name, None, f"{folder}/{name}")

    def players_and_ratings() -> list[Part]:
        listed = held("players")
        if not listed or not arrived["player_lists"].isEmpty():
            # A list that arrives late can be older than the one a player was taken from.
            lines = _read(spark, parts, "players").unionByName(named_players(arrived["player_lists"]))
            listed = [write("players", first_lines(lines))]
            sizes["players"] = _read(spark, listed, "players").count()
        players = _read(spark, listed, "players")
        ratings = _read(spark, parts, "waiting_ratings").unionByName(arrived["rating_lists"])
        known = materialize(rating_history(ratings, players).withColumn("period", period_index("year", "month")))
        with ThreadPoolExecutor(2) as pool:
            waiting = pool.submit(write, "waiting_ratings", ratings.join(players, "player_id", "left_anti"))
            ranked = rankings(known)
            found = [*listed, waiting.result(), *ranked]
        discard(known)
        return found

    def rankings(new: DataFrame) -> list[Part]:
        at_a_rating = new.groupBy("period", "rating").agg(F.count(F.lit(1)).alias("rows"))
        changed = at_a_rating.groupBy("period").agg(F.sum("rows").alias("rows"), F.max("rows").alias("most")).collect()  # calendar months
        sizes["rankings"] += sum(month.rows for month in changed)
        ranked_before = {p.period for p in held("rankings")}
        merged = {month.period for month in changed if month.period in ranked_before and month.most <= MOST_MERGED_AT_A_RATING}
        in_order = {month.period for month in changed} - merged
        of = lambda months: new.filter(F.col("period").isin(*months)).drop("period")

        def sort() -> DataFrame:
            rows = of(in_order).unionByName(_read(spark, parts, "rankings", in_order).drop("rank"))
            return ranked_history(rows, slices=1 + rows.count() // ROWS_PER_SLICE)

        def merge() -> DataFrame:
            # Rebalanced, a month is a few files; otherwise every task would write one for each month.
            rows = with_new_rows(_read(spark, parts, "rankings", merged), of(merged))
            return rows.hint("rebalance", F.col("year"), F.col("month"))

        def store(name: str, months: set[int], rows: Callable[[], DataFrame]) -> list[Part]:
            if months:
                write_table(rows().withColumn("period", period_index("year", "month")), f"{folder}/{name}", ["period"])
            return [Part("rankings", month, f"{folder}/{name}/period={month}") for month in sorted(months)]

        with ThreadPoolExecutor(2) as pool:
            stored = [pool.submit(store, "rankings", in_order, sort), pool.submit(store, "merged_rankings", merged, merge)]
            kept = [p for p in held("rankings") if p.period not in merged | in_order]
            return kept + [part for found in stored for part in found.result()]

    def added(name: str, feed: str, load: Callable[[DataFrame], DataFrame], key: str | None = None) -> list[Part]:
        if arrived[feed].isEmpty():
            return held(name)
        # Earlier arrivals win, so whatever the state holds stays.
        rows = load(arrived[feed])
        new = write(name, rows.join(_read(spark, parts, name).select(key), key, "left_anti").select(*rows.columns) if key else rows)
        sizes[name] += _read(spark, [new], name).count()
        return [*held(name), new]

    def games(reports: DataFrame) -> DataFrame:
        reports = reports.withColumn("game_id", F.coalesce("game_id", F.lit(ASSIGNED_ID_BASE) + F.col("line_id")))
        return game_columns(first_per_key(reports, ["game_id"], ["received_at", "line_id"]))

    steps = [players_and_ratings, lambda: added("tournaments", "tournament_lists", load_tournaments, "tournament_id"),
             lambda: added("registrations", "registration_lists", load_registrations), lambda: added("games", "game_lists", games, "game_id")]
    with ThreadPoolExecutor(len(steps)) as pool:  # the tables don't depend on each other, so Spark gets their jobs together
        parts_after = [part for found in list(pool.map(lambda step: step(), steps)) for part in found]

    run = spark.createDataFrame([(period, parts_after, list(sizes.items()))], _RUNS)
    run.coalesce(1).write.mode("append").parquet(f"{root}/_runs")


def import_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and table: year, month, table_name and the table's rows after the run."""
    month = ((F.col("period") - 1) % 12 + 1).cast("int")
    return _runs(spark, root).select(F.expr("int((period - 1) div 12)").alias("year"), month.alias("month"), F.inline("sizes"))
