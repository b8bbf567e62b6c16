"""Text normalization for names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim

from apportion.model import TEXT


def normalize_name(name: Column) -> Column:
    """Normalize ``name`` to Unicode NFC, lowercase and trim it, and collapse repeated spaces.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Deduplicate names before applying it.
    """

    @pandas_udf(TEXT)
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    return regexp_replace(trim(to_nfc_lowercase(name)), " +", " ")
