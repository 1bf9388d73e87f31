"""County-code normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a code: space, tab, carriage return,
# line feed and the byte-order mark that spreadsheet exports put on line one.
CODE_STRIP = " \t\r\n﻿"
# Requests and windows are typed by hand and only carry spaces and tabs.
SPACE_TAB = " \t"

CODE_WIDTH = 5


def _strip_pattern(chars: str) -> str:
    body = "".join({"\t": "\\t", "\r": "\\r", "\n": "\\n"}.get(c, c) for c in chars)
    return f"^[{body}]+|[{body}]+$"


def strip_code(col: Column | str, chars: str = CODE_STRIP) -> Column:
    """Remove the given characters from both ends of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _strip_pattern(chars), "")


def normalize_region_code(col: Column | str, chars: str = CODE_STRIP, keep_empty: bool = False) -> Column:
    """Trim, then left-pad with zeros to five characters; longer codes stay whole.

    An empty result becomes NULL so that it never matches another code, unless
    ``keep_empty`` asks for the plain padding (``'00000'``).
    """
    s = strip_code(col, chars)
    padded = F.lpad(s, F.greatest(F.length(s), F.lit(CODE_WIDTH)), "0")
    return padded if keep_empty else F.when(F.length(s) > 0, padded)
