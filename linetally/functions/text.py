"""Token and file-name expressions for the text corpus."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and
# form feed.  Vertical tab, no-break space and byte order marks stay inside.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Array of the tokens of a line, case and punctuation kept; null stays null."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def base_name(c: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(_col(c), "/", -1)


# The characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def caseless(text: str) -> str:
    """A form that two texts share if they differ only in case, composition of letters or white space."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return WHITE_SPACE.sub(" ", folded).strip(" ")


def caseless_form(c: Column | str) -> Column:
    """``caseless`` of each text; null stays null.  Spark has no function for composed letters."""

    @F.pandas_udf("string")
    def of_texts(texts: pd.Series) -> pd.Series:
        return texts.map(caseless, na_action="ignore")

    return of_texts(_col(c))
