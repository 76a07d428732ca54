"""Row fingerprints for change detection.

Each value is written as a NULL marker or as its length followed by its text,
so the encoding is unambiguous: ``(a, NULL)`` and ``(NULL, a)`` differ, and
moving characters between neighbouring values changes the encoded text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c: Column) -> Column:
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text))


def row_fingerprint(*cols: Column | str) -> Column:
    """32-character lower-case hex MD5 over an unambiguous encoding of the values."""
    parts = [_encode(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.md5(F.concat_ws("|", *parts))
