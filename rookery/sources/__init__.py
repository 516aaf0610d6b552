"""Readers and writers: raw feeds, comma-separated files and published tables."""

from rookery.sources.feeds import read_feed, read_feeds
from rookery.sources.tables import publish_tables, read_published

__all__ = ["read_feed", "read_feeds", "publish_tables", "read_published"]
