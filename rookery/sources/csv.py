"""Comma-separated feed files in the federation's layouts.

Files have one header line and are bound by position, not by header names.
Every column is read as text and converted with ``try_cast`` to its
declared type, so a bad cell becomes null instead of failing the load;
ratings printed as '2654.0' go through a number first. Several monthly
files can be appended into one frame, each row keeping the position of its
file in the list so that "first file wins" rules stay expressible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.functions.columns import parse_rating_text, plain_number
from rookery.schemas import GAMES_CSV, PLAYERS_CSV, RATINGS_CSV, REGISTRATIONS_CSV, TOURNAMENTS_CSV


def _as_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def _typed(column: str, dtype: T.DataType):
    text = F.trim(F.col(column))
    text = F.when(text != "", text)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        # Whole numbers are read as they are; a double would round long ids.
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(dtype)).otherwise(plain_number(text).try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isin("1", "true", "TRUE", "True"), F.lit(True)).when(
            text.isin("0", "false", "FALSE", "False"), F.lit(False))
    if isinstance(dtype, T.StringType):
        return F.col(column)
    return text.try_cast(dtype)


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType, line_breaks: bool = False,
             empty_text: str | None = None, **more: Column) -> DataFrame:
    """CSV files or folders, header skipped, columns bound by position and typed.

    ``line_breaks`` allows them inside quoted cells; a file is then read by one
    task, so large feeds should come as a folder of files. ``empty_text`` is
    what an empty cell of a text column holds. ``line_order`` rises with the
    place of a row: by the part number in the file's name, then by line.
    ``more`` adds columns, which may refer to ``_metadata`` of the file.
    """
    raw = (spark.read.schema(_as_text(schema)).option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
           .option("multiLine", line_breaks).csv(path))
    part = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-([0-9]+)", 1).try_cast("long"), F.lit(0))
    # Rows of one file keep their order in the id's low 33 bits if a single task reads the file.
    place = F.monotonically_increasing_id()
    order = part * (1 << 33) + place % (1 << 33) if line_breaks else place
    text = lambda f: _typed(f.name, f.dataType) if empty_text is None or not isinstance(f.dataType, T.StringType) else (
        F.coalesce(f.name, F.lit(empty_text)))
    return raw.select(*[text(f).alias(f.name) for f in schema.fields], order.alias("line_order"),
                      *[column.alias(name) for name, column in more.items()])


def csv_multi_scan(spark: SparkSession, paths: list[str], schema: T.StructType,
                   order_column: str = "source_order", **options) -> DataFrame:
    """Several files or folders in one scan; ``order_column`` holds the position of each row's file in the list.

    ``options`` go to ``csv_scan``.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    positions = []
    for i, path in enumerate(paths):
        location = hadoop.Path(path)
        positions += [F.lit(location.getFileSystem(conf).makeQualified(location).toString()), F.lit(i)]
    position = F.create_map(*positions)
    file = F.col("_metadata.file_path")
    # A row's file is in the list itself, or its folder is.
    folder = F.regexp_replace(file, "/[^/]*$", "")
    return csv_scan(spark, paths, schema, **options, **{order_column: F.coalesce(F.try_element_at(position, file), F.try_element_at(position, folder))})


def _in_file_order(raw: DataFrame, day) -> list:
    """Stand-ins for arrival time and line number, which the files lack.

    Lines of one file arrive together, in the order in which they are read;
    a later file arrives later.
    """
    order = F.col("source_order").cast("long") if "source_order" in raw.columns else F.lit(0).cast("long")
    arrived = F.date_add(F.to_date(F.lit(day)), order.cast("int")).cast("timestamp_ntz")
    return [arrived.alias("received_at"), (order * (1 << 50) + F.col("line_order")).alias("line_id")]


def rating_lists_from_csv(raw: DataFrame, day="2000-01-01") -> DataFrame:
    """Rating CSV rows in the rating-list feed layout."""
    return raw.select("player_id", F.trim("date").try_cast("date").alias("list_date"),
                      parse_rating_text("elo_standard").alias("elo_standard"), "elo_rapid", "elo_blitz", *_in_file_order(raw, day))


def tournament_lists_from_csv(raw: DataFrame, day="2000-01-01") -> DataFrame:
    """Tournament CSV rows in the announcement feed layout."""
    return raw.select("tournament_id", "name", "city", "country", F.trim("start_date").try_cast("date").alias("start_date"),
                      F.trim("end_date").try_cast("date").alias("end_date"), *_in_file_order(raw, day))


def registration_lists_from_csv(raw: DataFrame, day="2000-01-01") -> DataFrame:
    """Registration CSV rows in the registration feed layout; flags may be printed as numbers or words."""
    flag = lambda c: F.when(F.lower(F.trim(c)).isin("1", "true"), 1).when(F.lower(F.trim(c)).isin("0", "false"), 0).alias(c)
    return raw.select("tournament_id", F.col("fide_id").alias("player_id"),
                      F.trim("registration_date").try_cast("date").alias("registration_date"),
                      parse_rating_text("seed").alias("seed"), flag("bye"), flag("fee_paid"), *_in_file_order(raw, day))


def game_lists_from_csv(raw: DataFrame, day="2000-01-01") -> DataFrame:
    """Game CSV rows in the game-report feed layout; the files hold no round, board or move text."""
    return raw.select("game_id", "tournament_id", F.trim("date").try_cast("date").alias("played_on"),
                      F.col("joueur_blanc_id").alias("white_id"), F.col("joueur_noir_id").alias("black_id"),
                      F.col("resultat").alias("result"), F.col("format").alias("time_control"),
                      F.lit(None).cast("int").alias("round"), F.lit(None).cast("int").alias("board"),
                      F.lit(None).cast("string").alias("pgn"), *_in_file_order(raw, day))


def player_lists_from_csv(raw: DataFrame, list_dates: list | None = None) -> DataFrame:
    """Player CSV rows (read with ``csv_multi_scan``) in the player-list feed layout.

    ``list_dates[i]`` is the list date of the i-th file, so an earlier file wins
    in ``load_players`` just as an earlier monthly list does; without dates, each
    file counts as a day later than the one before. Ratings printed as
    '2654.0' are read through a number; the list date stands in for the arrival time.
    """
    if list_dates is None:
        list_date = F.date_add(F.to_date(F.lit("2000-01-01")), F.col("source_order"))
    else:
        list_date = F.element_at(F.array(*[F.lit(d).cast("date") for d in list_dates]), F.col("source_order") + 1)
    return raw.select(
        list_date.alias("list_date"), F.col("idx"), F.col("fide_id").alias("player_id"),
        "nom", "titre", "sexe", "pays",
        F.trim("age").try_cast("double").alias("age"),
        F.trim("annee_naissance").try_cast("double").alias("annee_naissance"),
        parse_rating_text("elo_standard").alias("elo_standard"),
        parse_rating_text("elo_rapid").alias("elo_rapid"),
        parse_rating_text("elo_blitz").alias("elo_blitz"),
        list_date.cast("timestamp_ntz").alias("received_at"))


#: For each feed, the layout of its files and what turns their rows into the feed's own.
LAYOUTS = {
    "player_lists": (PLAYERS_CSV, player_lists_from_csv),
    "rating_lists": (RATINGS_CSV, rating_lists_from_csv),
    "tournament_lists": (TOURNAMENTS_CSV, tournament_lists_from_csv),
    "registration_lists": (REGISTRATIONS_CSV, registration_lists_from_csv),
    "game_lists": (GAMES_CSV, game_lists_from_csv),
}


def feed_from_csv(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """A feed from its files, earlier files first; an empty cell is empty text, or null in other columns."""
    layout, to_feed = LAYOUTS[name]
    return to_feed(csv_multi_scan(spark, paths, layout, line_breaks=True, empty_text=""))
