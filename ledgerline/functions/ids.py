"""Deterministic identifiers.

New rows get ids derived from their natural key, so a retried task or a rerun of a job
produces the same ids and keyed merges stay idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derived_id(namespace: str, *keys: Column) -> Column:
    """A UUID-shaped string hashed from a namespace and the key columns."""
    h = F.sha2(F.concat_ws("\u001f", F.lit(namespace), *[k.cast("string") for k in keys]), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
