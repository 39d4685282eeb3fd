"""Text normalisation and CSV header splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode separators included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# One CSV field: double-quoted with "" escapes, or plain text up to the next comma.
# A quote that is never closed, as in a line cut short, holds all that follows.
# Possessive, so that a long quoted field needs no deep recursion.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*|$)|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: Column | str) -> Column:
    """Remove white space at both ends (tabs and Unicode spaces too)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def strip_blanks(text: Column | str) -> Column:
    """Remove spaces, tabs and line breaks at both ends (cheaper than ``strip_space``)."""
    return F.btrim(_col(text), F.lit(" \t\n\r\f\u000b"))


def casefold_trim(text: Column | str) -> Column:
    """Trimmed text in a case-insensitive form; accents are kept.

    Upper-casing first joins letters that share a capital, such as the two Greek
    sigmas, as Unicode case folding does. Folding also expands the German sharp s
    and keeps the dotless i apart from the i that its capital stands for.
    """
    parts = F.split(strip_space(text), "ı", -1)
    folded = F.array_join(F.transform(parts, lambda part: F.lower(F.upper(part))), "ı")
    return F.replace(folded, F.lit("ß"), F.lit("ss"))


def split_csv_line(line: Column | str) -> Column:
    """Split one CSV line into its field values.

    Drops one leading UTF-8 byte order mark, splits on commas outside double
    quotes, then removes the surrounding quotes and undoubles inner quotes.
    """
    body = F.regexp_replace(_col(line), "^\ufeff", "")
    # A comma before the first field too: an empty first field must not swallow the next one.
    raw = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(_CSV_FIELD), 1)

    def unquote(field: Column) -> Column:
        # Of the quotes after the first, doubled ones are text and a single one ends the quoted part.
        inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field)), '"("?)', "$1")
        return F.when(field.startswith('"'), inner).otherwise(field)

    return F.transform(raw, unquote)
