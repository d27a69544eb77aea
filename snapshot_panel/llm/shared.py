"""Helpers that several text operators use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..storage import saved as saved

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; every other character stays."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
