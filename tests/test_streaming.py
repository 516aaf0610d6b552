"""Streaming jobs: a stopped and restarted ingest ends with the batch result."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq

from compare import rows
from rookery import jobs
from rookery.plans.loading import load_games
from rookery.schemas import GAME_LISTS, REGISTRATION_LISTS
from rookery.sources.feeds import read_feed
from rookery.streaming.games import ASSIGNED_ID_BASE, run_game_ingest
from rookery.streaming.late_games import read_late_games, run_late_games
from rookery.streaming.release import read_released_games, run_game_release


def _split_feed(feed_dir: str, out_dir: str, parts: int) -> None:
    table = pq.read_table(f"{feed_dir}/game_lists.parquet")
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending"), ("line_id", "ascending")])
    table = table.take(order)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out_dir}/game_lists_{i:03d}.parquet")


def _comparable(values):
    # Ids assigned to reports without one are arbitrary; compare the other columns.
    return rows([(r[0] if r[0] < ASSIGNED_ID_BASE else None,) + tuple(r[1:]) for r in values])


def test_restart_resumes_without_loss_or_duplicates(spark, data_root, scratch):
    feed_dir = os.path.join(data_root, "odd")
    source = os.path.join(scratch, "source")
    staging = os.path.join(scratch, "staging")
    os.makedirs(source)
    os.makedirs(staging)
    _split_feed(feed_dir, staging, 4)
    files = sorted(os.listdir(staging))
    root = os.path.join(scratch, "state")
    # First run sees half of the files; the second run, on the same checkpoint, the rest.
    for name in files[:2]:
        os.link(os.path.join(staging, name), os.path.join(source, name))
    run_game_ingest(spark, source, root, "game_lists_*.parquet", files_per_batch=1)
    for name in files[2:]:
        os.link(os.path.join(staging, name), os.path.join(source, name))
    handler = run_game_ingest(spark, source, root, "game_lists_*.parquet", files_per_batch=1)
    got = handler.games(spark).collect()
    feed = read_feed(spark, feed_dir, "game_lists")
    want = load_games(feed).collect()
    top = feed.agg({"game_id": "max"}).first()[0]
    assert len(got) == len(want)
    assert len({r.game_id for r in got}) == len(got)
    assert _comparable(got) == _comparable([tuple(r) if r.game_id <= top else
                                            (ASSIGNED_ID_BASE,) + tuple(r)[1:] for r in want])


def test_one_file_and_shuffled_parts_and_small_batches_agree(spark, data_root, scratch):
    """The feed as one file, as a folder of part files, and one file per batch; a second call reads only what is new."""
    whole = os.path.join(data_root, "sf0.001")
    split = os.path.join(scratch, "split")
    for name in ("game_lists", "rating_lists"):
        feed = spark.read.parquet(f"{whole}/{name}.parquet")
        feed.repartition(4, "line_id").write.parquet(f"{split}/{name}.parquet")
    spark.read.parquet(f"{whole}/player_lists.parquet").write.parquet(f"{split}/player_lists.parquet")
    for name in ("stream_late_games", "stream_live_standings", "stream_daily_activity", "stream_rating_sync"):
        job = getattr(jobs, name)
        want = rows(job(spark, whole).collect())
        root = os.path.join(scratch, name)
        assert want and rows(job(spark, split, root).collect()) == want, name
        assert rows(job(spark, split, root).collect()) == want, name
    assert jobs.stream_game_ingest(spark, split).count() == jobs.load_games(spark, whole).count()
    path = run_late_games(spark, split, os.path.join(scratch, "small"), "game_lists.parque[t]", files_per_batch=1)
    assert rows(read_late_games(spark, path).collect()) == rows(jobs.stream_late_games(spark, whole).collect())


def test_reports_wait_for_registrations_over_restarts(spark, scratch):
    """Two runs on one checkpoint; a report waits for a registration that only the second run sees."""
    at = lambda hour: datetime(2024, 5, 1, hour)
    # Made up for the test: (game_id, tournament_id, white_id, black_id, received_at, line_id).
    reports = [[(10, 1, 1, 2, at(1), 1), (None, 1, 1, 3, at(2), 2), (12, 1, None, 2, at(3), 3), (10, 1, 1, 2, at(1), 1)],
               [(14, 1, 2, 1, at(9), 4), (15, 2, 1, 2, at(9), 5), (16, 1, 1, 1, at(9), 6)]]
    # (tournament_id, player_id, received_at, line_id); player 1 registers twice, player 2 of tournament 2 never.
    arrivals = [[(1, 1, at(4), 1), (1, 2, at(5), 2), (2, 1, at(5), 3)], [(1, 3, at(8), 4), (1, 1, at(8), 5)]]
    root = os.path.join(scratch, "state")

    def arrive(feed, names, schema, rows_of, run):
        full = [tuple(dict(zip(names, r)).get(f.name) for f in schema) for r in rows_of]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{scratch}/{feed}_{run}.parquet")

    released = []
    for run in (0, 1):
        arrive("games", ("game_id", "tournament_id", "white_id", "black_id", "received_at", "line_id"), GAME_LISTS, reports[run], run)
        arrive("registrations", ("tournament_id", "player_id", "received_at", "line_id"), REGISTRATION_LISTS, arrivals[run], run)
        path = run_game_release(spark, scratch, root, "games_*.parquet", "registrations_*.parquet", files_per_batch=1)
        released.append(sorted(tuple(r) for r in read_released_games(spark, path).collect()))
    assert released[0] == [(1, 10, 1, at(5))]
    assert released[1] == [(1, 10, 1, at(5)), (2, None, 1, at(8)), (4, 14, 1, at(9)), (6, 16, 1, at(9))]
