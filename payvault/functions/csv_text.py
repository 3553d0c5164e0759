"""CSV lines as the bulk loader reads and writes them, with built-in string functions.

Fields are separated by ','.  A field that starts with '"' runs to the next
'"' that is not doubled and may hold commas; '""' inside it stands for one
'"'.  A '"' inside a field that does not start with one is an ordinary
character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated groups are possessive: Java's regex engine then loops over them, where it
# would otherwise recurse for every repetition and overflow the stack on long lines.
_FIELD = r'("(?:[^"]++|"")*+"|[^",][^,]*+|)'
# A whole line: fields, each preceded by a comma once a comma is prepended.
LINE_PATTERN = r"\A(?:," + _FIELD + r")*+\z"
# One field and the comma before it.
FIELD_PATTERN = "," + _FIELD


def split_line(line) -> Column:
    """The line's fields, unquoted; null when the line is not well-formed CSV."""
    c = F.col(line) if isinstance(line, str) else line
    prefixed = F.concat(F.lit(","), c)
    raw = F.regexp_extract_all(prefixed, F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    return F.when(prefixed.rlike(LINE_PATTERN), unquoted)


def quote_field(value) -> Column:
    """Enclose a field in '"' (doubling inner '"') if it holds a comma, '"', CR or LF."""
    c = F.col(value) if isinstance(value, str) else value
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def join_fields(fields: list[Column]) -> Column:
    return F.concat_ws(",", *[quote_field(f) for f in fields])
