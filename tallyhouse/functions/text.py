"""Text normalization and tokenization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)


def place_key(name: Column) -> Column:
    """Normalize a place name: lowercase, strip accents, collapse whitespace and hyphens to single spaces, and trim."""

    # Spark has no built-in Unicode decomposition. A nested UDF is pickled by value, so workers do not need this
    # package installed.
    @pandas_udf("string")
    def to_lowercase_nfd(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").str.lower()

    unaccented = regexp_replace(to_lowercase_nfd(name), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"[ \t\r\n-]+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into an ordered array of lowercase words and emoji, dropping punctuation and whitespace."""
    return regexp_extract_all(lower(upper(text)), lit(r"[\p{L}\p{M}\p{N}]++|\p{So}"), 0)
