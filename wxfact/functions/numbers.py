"""Numeric text to doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so that a mismatch is found without trying again.
DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_decimal(text: Column | str) -> Column:
    """Read trimmed text as a double; empty, non-numeric, NaN or infinite text gives null.

    Only plain and exponent notation count as numbers: Spark's cast would also
    read a type suffix ("12.3F") or a hexadecimal number. It trims surrounding white space. NaN is turned into null
    because Spark orders NaN above every number and treats it as equal to itself,
    which would raise false wind flags and join missing coordinates.
    """
    text = F.col(text) if isinstance(text, str) else text
    value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))
