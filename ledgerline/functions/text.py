"""Text keys for matching customer accounts.

Spark has no Unicode normalisation function, so the key is built in an Arrow-batched
pandas UDF: one vectorised call per batch, no per-row Python round trip.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _email_key(s: pd.Series) -> pd.Series:
    return s.str.strip().str.normalize("NFC").str.lower()


@F.pandas_udf(T.StringType())
def _name_key(s: pd.Series) -> pd.Series:
    return s.str.strip().str.replace(r"\s+", " ", regex=True).str.normalize("NFC").str.lower()


def email_key(email: Column) -> Column:
    """Mailbox key: surrounding white space removed, Unicode NFC, lower case."""
    return _email_key(email)


def name_key(name: Column) -> Column:
    """Name key: trimmed, inner white-space runs made single, Unicode NFC, lower case."""
    return _name_key(name)


def canonical_label(label: Column, synonyms: dict[str, str] | None = None) -> Column:
    """A category label trimmed and lower-cased, with known synonyms mapped to their
    canonical spelling (for example ``credit_card`` to ``card``)."""
    v = F.lower(F.trim(label))
    for raw, canonical in (synonyms or {}).items():
        v = F.when(v == raw, F.lit(canonical)).otherwise(v)
    return v
