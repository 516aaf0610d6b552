"""Playing strength fitted to all game outcomes, anchored to listed ratings.

The strengths r maximise the Elo log-likelihood of the decisive and drawn
games plus a Gaussian prior that pulls each player toward an anchor m (the
listed rating, or 1500):

    sum_games [s ln p + (1 - s) ln(1 - p)] - sum_ids (r - m)^2 / (2 sigma^2),
    p = 1 / (1 + 10^((r_black - r_white) / 400)).

The objective is strictly concave, so Newton's method converges to the unique
maximiser once a step that overshoots is shortened until the objective rises. Its Hessian is a weighted graph Laplacian plus a diagonal, so each
Newton system is solved inexactly with Jacobi-preconditioned conjugate
gradients (truncated Newton). A matrix-vector product is one join of the
pairing list with the vector on the opponent and one grouping by player;
repeated games of a pair are one weighted row. The weighted pairings stay
partitioned by opponent while a system is solved, so a product moves the
vector to them and neither moves them nor gathers the vector on the driver.
Vectors are stored after every product, so plans stay shallow, and deleted
once the next one is there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.functions.columns import VALID_RESULTS, white_score
from rookery.operators.materialize import discard, materialize

K = math.log(10) / 400.0
DEFAULT_ANCHOR = 1500.0
PRIOR_SD = 200.0
PAIRINGS_A_PARTITION = 500_000


def used_games(games: DataFrame) -> DataFrame:
    """white_id, black_id and white's score s of every game the fit uses."""
    return (games.filter(F.col("white_id").isNotNull() & F.col("black_id").isNotNull()
                         & (F.col("white_id") != F.col("black_id"))
                         & F.col("result").isin(*VALID_RESULTS))
            .select("white_id", "black_id", white_score("result").alias("s")))


def game_sides(used: DataFrame) -> DataFrame:
    """Each used game from both sides: player_id, opponent_id and the player's score."""
    sides = F.array(
        F.struct(F.col("white_id").alias("player_id"), F.col("black_id").alias("opponent_id"),
                 F.col("s").alias("score")),
        F.struct(F.col("black_id").alias("player_id"), F.col("white_id").alias("opponent_id"),
                 (1.0 - F.col("s")).alias("score")))
    return used.select(F.inline(sides))


def _scalars(df: DataFrame, **exprs) -> dict[str, float]:
    row = df.agg(*[e.alias(n) for n, e in exprs.items()]).first()
    return {n: float(row[n] or 0.0) for n in exprs}


def _at_both_ends(pairings: DataFrame, values: DataFrame) -> DataFrame:
    """Pairings with the row of ``values`` of either player, as ``own`` and ``other``; if Spark broadcasts them, then once for both."""
    return (pairings.join(values.alias("own"), pairings["player_id"] == F.col("own.player_id"))
            .join(values.alias("other"), pairings["opponent_id"] == F.col("other.player_id")))


def _weighted(pairings: DataFrame, state: DataFrame, partitions: int) -> DataFrame:
    """Weight and gradient term of each pairing at the strengths of ``state``, kept partitioned by opponent."""
    p = 1.0 / (1.0 + F.exp((F.col("other.r") - F.col("own.r")) * K))
    return (_at_both_ends(pairings, state.select("player_id", "r"))
            .select(pairings["player_id"], "opponent_id", (K * K * p * (1.0 - p) * F.col("n")).alias("w"),
                    (K * (F.col("score") - F.col("n") * p)).alias("gt"))
            .repartition(partitions, "opponent_id").persist())


def _pulled(weighted: DataFrame, vec: DataFrame) -> DataFrame:
    """Per player, the sum of w * d of the opponent over the player's pairings."""
    opponents = vec.select(F.col("player_id").alias("opponent_id"), F.col("d").alias("_do")).hint("shuffle_hash")
    return weighted.join(opponents, "opponent_id").groupBy("player_id").agg(F.sum(F.col("w") * F.col("_do")).alias("_wd"))


def _objective(pairings: DataFrame, state: DataFrame, lam: float, shares: list[float]) -> list[float]:
    """The objective at ``r + share * x`` for each share, in one pass over the pairings."""
    gap = lambda t: (F.col("other.r") - F.col("own.r") + t * (F.col("other.x") - F.col("own.x"))) * K
    # ln p = -ln(1 + e^gap), written so that a wide gap does not overflow.
    ln_p = lambda t: -(F.greatest(gap(t), F.lit(0.0)) + F.log1p(F.exp(-F.abs(gap(t)))))
    fit = (_at_both_ends(pairings, state.select("player_id", "r", "x"))
           .agg(*[F.sum(F.col("score") * ln_p(t)).alias(f"t{i}") for i, t in enumerate(shares)]).first())
    prior = state.agg(*[F.sum(F.pow(F.col("r") + t * F.col("x") - F.col("m"), 2)).alias(f"t{i}")
                        for i, t in enumerate(shares)]).first()
    return [fit[i] - prior[i] * lam / 2 for i in range(len(shares))]


def fit_strengths(games: DataFrame, players: DataFrame, prior_sd: float = PRIOR_SD,
                  tol: float = 1e-4, cg_forcing: float = 0.1) -> DataFrame:
    """player_id, strength and games for every id in a used game.

    Stops when the largest step is below ``tol`` rating points, however many
    steps that takes. Raises ArithmeticError if a larger step cannot improve
    the objective any more.
    """
    lam = 1.0 / (prior_sd * prior_sd)
    pairings = materialize(game_sides(used_games(games)).groupBy("player_id", "opponent_id")
                           .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n")))
    partitions = max(pairings.sparkSession.sparkContext.defaultParallelism, math.ceil(pairings.count() / PAIRINGS_A_PARTITION))
    anchors = (pairings.groupBy("player_id").agg(F.sum("n").alias("games"))
               .join(players.select("player_id", "rating"), "player_id", "left")
               .select("player_id", "games",
                       F.coalesce(F.col("rating").cast("double"), F.lit(DEFAULT_ANCHOR)).alias("m")))
    state = materialize(anchors.withColumn("r", F.col("m")))
    while True:
        weighted = _weighted(pairings, state, partitions)
        stored = vec = materialize(
            weighted.groupBy("player_id").agg(F.sum("gt").alias("_g"), F.sum("w").alias("_w"))
            .join(state.hint("merge"), "player_id")
            .select("player_id", "games", "m", "r",
                    (F.col("_g") - lam * (F.col("r") - F.col("m"))).alias("res"),
                    (F.col("_w") + lam).alias("dg"))
            .withColumn("x", F.lit(0.0))
            .withColumn("z", F.col("res") / F.col("dg"))
            .withColumn("d", F.col("z")))
        s = _scalars(vec, rz=F.sum(F.col("res") * F.col("z")), rr=F.sum(F.col("res") * F.col("res")))
        rz, g_norm = s["rz"], math.sqrt(s["rr"])
        while rz > 0.0:
            # (A d)_i = dg_i d_i - sum over i's games of w * d_opponent.
            previous, stored = stored, materialize(
                vec.join(_pulled(weighted, vec).hint("merge"), "player_id").withColumn("ad", F.col("dg") * F.col("d") - F.col("_wd")).drop("_wd"))
            discard(previous)
            vec = stored
            curvature = _scalars(vec, dad=F.sum(F.col("d") * F.col("ad")))["dad"]
            if curvature <= 0.0:
                break
            alpha = rz / curvature
            vec = (vec.withColumn("x", F.col("x") + alpha * F.col("d"))
                   .withColumn("res", F.col("res") - alpha * F.col("ad"))
                   .withColumn("z", F.col("res") / F.col("dg")).drop("ad"))
            s = _scalars(vec, rz=F.sum(F.col("res") * F.col("z")),
                         rr=F.sum(F.col("res") * F.col("res")))
            if math.sqrt(s["rr"]) <= cg_forcing * g_norm:
                break
            vec = vec.withColumn("d", F.col("z") + (s["rz"] / rz) * F.col("d"))
            rz = s["rz"]
        step = _scalars(vec, step=F.max(F.abs("x")))["step"]
        share = 1.0
        if step >= tol:
            shares = [0.0] + [0.5 ** k for k in range(12)]
            at = _objective(pairings, vec, lam, shares)
            best = max(range(len(shares)), key=lambda i: at[i])
            share = shares[best]
            # Close to the maximum, the objective can no longer tell small steps apart.
            if share == 0.0 and step < 1.0:
                share = 1.0
            elif share == 0.0:
                raise ArithmeticError(f"no step improves the strengths; the largest change left is {step:.3g}")
        previous, state = state, materialize(vec.select("player_id", "games", "m", (F.col("r") + share * F.col("x")).alias("r")))
        discard(previous, stored)
        weighted.unpersist()
        if step < tol:
            discard(pairings)
            return state.select("player_id", F.col("r").alias("strength"),
                                F.col("games").cast("long").alias("games"))
