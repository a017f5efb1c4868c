"""Canonical form of free-text location labels (city, country)."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def canonical_text(value: str | None) -> str | None:
    """NFC, outer white space removed, inner runs collapsed to one space, full case folding, NFC again.

    Text that is empty after trimming becomes None.
    """
    if value is None:
        return None
    text = _SPACES.sub(" ", unicodedata.normalize("NFC", value)).strip().casefold()
    return unicodedata.normalize("NFC", text) or None


@pandas_udf(StringType())
def _canonical_label(values: pd.Series) -> pd.Series:
    return values.map(canonical_text, na_action="ignore")


def canonical_label(col: Column) -> Column:
    """Arrow-batched canonical form; Spark has no built-in Unicode normalization or case folding."""
    return _canonical_label(col)
