"""Which documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 3, 1


def held_out(doc_id: Column | str) -> Column:
    """True for the third of all documents that is kept for measuring, chosen by a checksum of the id."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
