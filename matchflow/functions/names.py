"""Player name normalization for matching spelling variants."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim


def normalize_name(column: str) -> Column:
    """Strip combining accents from a name, lowercase it, and collapse and trim whitespace.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF; apply this to distinct names.
    """

    # Defined locally so that it is serialized by value and executors need not import this package.
    @pandas_udf("string")
    def strip_accents_udf(names: pd.Series) -> pd.Series:
        def strip_accents(name: str) -> str:
            decomposed = unicodedata.normalize("NFD", name)
            return (
                name
                if name.isascii()
                else "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
            )

        return names.map(strip_accents, na_action="ignore")

    return trim(regexp_replace(lower(strip_accents_udf(column)), r"\s+", " "))
