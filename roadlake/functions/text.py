"""Text keys: folding spelling variants of weather conditions, and words of descriptions."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Ship this module's code with the UDF so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dash characters folded to '-': en dash and em dash.
DASHES = {"–": "-", "—": "-"}
_DASH_TABLE = str.maketrans(DASHES)
_SPACES = re.compile(r"\s+")

# A word is a maximal run of Unicode letters or decimal digits.
WORD_SPLIT = r"[^\p{L}\p{Nd}]+"


def fold_condition(text: str | None) -> str | None:
    """Unicode NFKC, dashes to '-', white space trimmed and collapsed, lower-cased."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).translate(_DASH_TABLE)
    return _SPACES.sub(" ", folded).strip().lower()


@F.pandas_udf(T.StringType())
def condition_key(texts: pd.Series) -> pd.Series:
    """Vectorised ``fold_condition``; Spark has no built-in Unicode normalisation."""
    return texts.map(fold_condition, na_action="ignore")


def words(text: Column) -> Column:
    """Lower-cased words of at least two characters, in order, repeats kept; [] for NULL text."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_SPLIT)
    return F.filter(F.transform(parts, lambda w: F.lower(w)), lambda w: F.length(w) > 1)
