"""Unicode folding of free text.

Spark SQL has no Unicode normalisation function, so compatibility decomposition
runs in an Arrow-batched pandas UDF; everything around it (mark removal,
lower-casing, white-space handling, word splitting) stays in built-in
expressions."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python functions here run on executors; ship them by value so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def nfkd(text: pd.Series) -> pd.Series:
    """Unicode compatibility decomposition (NFKD) of each value; NULL stays NULL."""
    return text.map(lambda s: unicodedata.normalize("NFKD", s) if isinstance(s, str) else None)


def fold_text(c: str | Column) -> Column:
    """Decompose, drop combining marks and lower-case, so that composed and
    decomposed accents, accented and plain letters, and any letter case agree."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(nfkd(c), r"\p{M}+", ""))


def canonical_city(c: str | Column) -> Column:
    """Canonical spelling of a city: folded text, outer white space removed and
    inner white-space runs collapsed to one space."""
    return F.trim(F.regexp_replace(fold_text(c), r"(?U)\s+", " "))
