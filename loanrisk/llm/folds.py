"""Fixed folds of a table by a checksum of its ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5


def fold(identifier: Column) -> Column:
    """The CRC-32 of the id's text, modulo FOLDS; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(identifier.cast("string")), F.lit(FOLDS)), F.lit(0)).cast("int")
