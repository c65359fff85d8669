"""Access-log expressions: the request matcher and the combined-format parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# GET or POST as a whole token, then the URL, then any HTTP version.
# Group 1 is the method and group 2 the URL, query string included.
REQUEST_PATTERN = r'(?:^|[\s"])(GET|POST)\s+(\S+)\s+HTTP/\d'

# Combined log format, fields separated by single spaces:
# client ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD url HTTP/x.y" status bytes
# optionally followed by "referer" and "agent".  Groups 10 and 11 keep the
# quotes, so an absent field (empty group) differs from an empty quoted one.
ACCESS_LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] '
    r'"([A-Za-z]+) (\S+) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-)'
    r'(?: ("[^"]*"))?(?: ("[^"]*"))?\z'
)
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def request_method(c: Column | str) -> Column:
    """GET or POST of the first request match, empty string when none."""
    return F.regexp_extract(_col(c), REQUEST_PATTERN, 1)


def request_url(c: Column | str) -> Column:
    """URL of the first request match, empty string when none."""
    return F.regexp_extract(_col(c), REQUEST_PATTERN, 2)


def client_of(c: Column | str) -> Column:
    """Text before the first space; the whole line when it has no space."""
    return F.substring_index(_col(c), " ", 1)


def query_parameter(url: Column | str, name: str) -> Column:
    """Value of the first parameter ``name`` behind the ``?`` of a URL, still encoded; null if there is none."""
    parameters = F.split(F.regexp_extract(_col(url), r"(?s)\?(.*)", 1), "&")
    first = F.get(F.filter(parameters, lambda p: F.substring_index(p, "=", 1) == name), 0)
    return F.substring(first, F.lit(len(name) + 2), F.length(first))


def form_text(c: Column | str) -> Column:
    """Text of a form-encoded value: ``+`` is a space and ``%XX`` a byte of UTF-8.

    Null if an escape is broken or the bytes are no valid text, where Spark's
    own decoding would put in replacement characters.
    """
    col = F.replace(_col(c), F.lit("+"), F.lit(" "))
    pieces = F.regexp_extract_all(col, F.lit("%..|[^%]+"), F.lit(0))
    as_hex = F.transform(pieces, lambda p: F.when(p.startswith("%"), F.substring(p, 2, 2)).otherwise(F.hex(p)))
    text = F.try_validate_utf8(F.unhex(F.array_join(as_hex, "")).cast("string"))
    return F.when(~col.rlike("%(?![0-9A-Fa-f]{2})"), text)
