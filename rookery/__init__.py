"""rookery: chess federation analytics on Spark DataFrames.

Loads monthly player lists, rating lists, tournaments, registrations and game
reports into typed tables, and computes leaderboards, statistics, rating
history, head-to-head records, recent form and tournament standings; it also
maintains the tables in batches and streams.
"""

__version__ = "0.1.0"
