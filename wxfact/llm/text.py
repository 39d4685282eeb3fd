"""What counts as a word, natively and in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space; Python's bytes.split() makes the same cut.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(text: Column) -> Column:
    """The text as bytes, null as empty: what the batch functions of this package take."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


class Memory(dict):
    """What ``compute`` returned for the keys asked last.

    Call ``trim`` between batches: it bounds the memory to about twice ``size``
    keys and keeps those that are asked again and again.
    """

    def __init__(self, compute: Callable, size: int) -> None:
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value

    def trim(self) -> None:
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
