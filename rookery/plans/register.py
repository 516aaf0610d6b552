"""People who may stand in the player register twice."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rookery.operators.materialize import materialize

#: Letters by which the names of one person may differ.
MOST_EDITS = 2


@F.pandas_udf(StringType())
def _without_accents(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M")), na_action="ignore")


def _with_letters_left_out(name: str) -> Column:
    """Hashes of a name with none, one or two of its characters left out."""
    places = F.sequence(F.lit(0), F.length(name))
    # Place 0 leaves nothing out.
    without = lambda i, j: F.xxhash64(F.concat(F.substring(name, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substring(name, i + 1, F.greatest(j - i - 1, F.lit(0))),
                                               F.substring(name, j + 1, F.length(name))))
    return F.array_distinct(F.flatten(F.transform(places, lambda i: F.transform(F.filter(places, lambda j: (j > i) | (j == 0) & (i == 0)), lambda j: without(i, j)))))


def same_person(players: DataFrame) -> DataFrame:
    """Pairs of players with names at most two edits apart and no different years of birth.

    Two names that close become equal when up to two characters are left out
    of each, so names are joined on what is left of them, and the distance
    confirms each pair. Equal names are one name there, however many players
    bear it.
    """
    plain = F.trim(F.regexp_replace(_without_accents(F.lower("name")), r"(?U)\s+", " "))
    people = materialize(players.select("player_id", "birth_year", plain.alias("plain")).filter("plain != ''"))
    names = materialize(people.select("plain").distinct().select("plain", F.explode(_with_letters_left_out("plain")).alias("left")))
    other = names.withColumnRenamed("plain", "other")
    pairs = names.join(other, "left").filter("plain < other").select("plain", "other").distinct().withColumn(
        "edits", F.levenshtein("plain", "other", MOST_EDITS)).filter("edits >= 0")
    pairs = materialize(pairs.union(people.groupBy("plain").count().filter("count > 1").select("plain", F.col("plain"), F.lit(0))))
    second = people.select(F.col("plain").alias("other"), F.col("player_id").alias("other_id"), F.col("birth_year").alias("other_year"))
    return (pairs.join(people, "plain").join(second, "other")
            .filter("(edits > 0 or player_id < other_id) and coalesce(birth_year = other_year, true)")
            .select(F.least("player_id", "other_id").alias("player_id"), F.greatest("player_id", "other_id").alias("other_id"), "edits"))
