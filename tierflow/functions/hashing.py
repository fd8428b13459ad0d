"""Content hashes used for change detection.

``row_hash`` is the silver layer's hash: SHA-256 (lower-case hex) of the
non-NULL business values cast to text and joined with ``||``.  It skips NULLs
and does not escape the separator, so ``(a, NULL, b)`` and ``(a, b, NULL)``
hash alike; :func:`safe_row_hash` is an unambiguous alternative for callers
who do not need to stay compatible with existing silver tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def row_hash(cols: list[str | Column]) -> Column:
    """SHA-256 hex of the non-NULL values joined by ``||``, in the given order."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.sha2(F.concat_ws(SEPARATOR, *texts), 256)


def safe_row_hash(cols: list[str]) -> Column:
    """SHA-256 of ``name=length:value`` pairs of non-NULL values sorted by name.

    Lengths make every value self-delimiting, names tie a value to its column,
    and sorting by name makes the hash independent of column order, so a new
    all-NULL column leaves every hash unchanged.
    """
    parts = []
    for name in sorted(cols):
        text = F.col(name).cast("string")
        parts.append(F.when(text.isNotNull(),
                            F.concat(F.lit(name + "="), F.length(text).cast("string"),
                                     F.lit(":"), text)))
    return F.sha2(F.concat_ws("\u001f", *parts), 256)
