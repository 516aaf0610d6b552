"""Judge urls by allow and block rules on hosts and paths.

A rule such as ``example.org/en/`` fits the host, all of its subdomains and
every path that starts with ``/en/``. Each url is expanded into the
expressions that could be a rule: host suffixes by whole labels, each with
path prefixes of the lengths that rules have. Expressions meet rules in an
equi-join on a short hash prefix; the full digest confirms, and the longest
rule wins. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules up to this many are sent to every task; more are joined by shuffling.
BROADCAST_RULES = 100_000

#: Where no rule fits.
DEFAULT_VERDICT = "allow"

RULES = """VALUES ('org/', 'allow'), ('example.org/es/', 'block'), ('example.org/en/1', 'block'),
                  ('com/fr/', 'allow'), ('com/de/', 'block') AS rules(rule, verdict)"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PRIORITY_STEP = 1 << 20


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z lower-cased."""
    return F.translate(_after_scheme(url, 1), _UPPER, _LOWER)


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _after_scheme(url, 2)


def _after_scheme(url: Column | str, part: int) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)", part)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def _prepared(rules: DataFrame) -> DataFrame:
    """One row per rule: its digest, shape and priority; block wins where a rule is listed as both."""
    host = F.translate(F.substring_index("rule", "/", 1), _UPPER, _LOWER)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    parts = rules.filter(F.col("rule").contains("/") & F.col("verdict").isin("allow", "block")).select(
        host.alias("host"), path.alias("path"), (F.col("verdict") == "block").cast("int").alias("blocks"))
    return (parts.groupBy("host", "path").agg(F.max("blocks").alias("blocks"))
            .select(_digest(F.col("host"), F.col("path")).alias("digest"), F.size(F.split("host", r"\.")).alias("labels"),
                    F.length("path").alias("path_length"), F.length(F.concat("host", "path")).alias("length"), "blocks"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT,
               broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has ``rule`` (host/path) and ``verdict`` (allow or block); other
    rows are ignored. Null urls and urls without ``://`` have an empty host and
    path, which no rule fits. Repeated pages give repeated rows. The page's
    other columns are ignored.
    """
    prepared = _prepared(rules)
    # Distinct shapes are few: a path length is at most that of a url, and a host has few labels.
    listed = ", ".join(f"({r.labels}, {r.path_length})" for r in prepared.select("labels", "path_length").distinct().collect())
    shapes = F.expr(f"CAST(array({listed}) AS array<struct<labels: int, path_length: int>>)")
    small = prepared.limit(broadcast_rules + 1).count() <= broadcast_rules
    known = prepared.select(F.substring("digest", 1, 8).alias("short"), F.col("digest").alias("rule_digest"),
                            F.struct("labels", "path_length").alias("shape"),
                            (F.col("length") * 2 + F.col("blocks")).alias("strength"))
    rows = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    fitting = F.filter(shapes, lambda s: (s["labels"] <= F.size(F.split("host", r"\.")))
                       & (s["path_length"] <= F.length("path")))
    expressions = (rows.select("*", F.explode_outer(fitting).alias("s"))
                   .withColumn("digest", _digest(F.expr("substring_index(host, '.', -s.labels)"),
                                                 F.expr("substring(path, 1, s.path_length)"))))
    matched = expressions.join(F.broadcast(known) if small else known,
                               (F.substring("digest", 1, 8) == F.col("short")) & (F.col("digest") == F.col("rule_digest")),
                               "left")
    # One number holds strength and shape, so the grouping stays a plain maximum.
    code = (F.col("strength").cast("long") * _PRIORITY_STEP + F.col("s.path_length")) * 1024 + F.col("s.labels")
    best = matched.groupBy("row", "page_id", "host", "path").agg(
        F.max(F.when(F.col("short").isNotNull(), code)).alias("best"))
    strength = F.expr(f"best div {1024 * _PRIORITY_STEP}")
    rule = F.concat(F.expr("substring_index(host, '.', -int(best % 1024))"),
                    F.expr(f"substring(path, 1, int(best div 1024 % {_PRIORITY_STEP}))"))
    return best.select("page_id", "host", "path", F.when(F.col("best").isNotNull(), rule).alias("rule"),
                       F.when(F.col("best").isNull(), default).when(strength % 2 == 1, "block").otherwise("allow").alias("verdict"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), spark.sql(f"SELECT * FROM {RULES}"))
