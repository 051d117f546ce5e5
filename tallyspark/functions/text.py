"""Text normalisation for grouping dirty labels."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed from both ends of a label.
_SPACES = " \t\n\r\f\v"


def _fold(value: str) -> str:
    return unicodedata.normalize("NFC", value).strip(_SPACES).lower()


@F.pandas_udf(T.StringType())
def _fold_labels(labels: pd.Series) -> pd.Series:
    # Labels repeat heavily, so fold each distinct value of the Arrow batch
    # once and map the batch through the result.
    distinct = labels.dropna().unique()
    folded = {value: _fold(value) for value in distinct}
    return labels.map(folded)


def normalized_label(col: Column | str) -> Column:
    """NFC form, surrounding white space removed, lower case; NULL stays NULL.

    Spark SQL has no Unicode normalisation function, so this is an
    Arrow-batched pandas UDF that does Python work once per distinct value
    in each batch.
    """
    if isinstance(col, str):
        col = F.col(col)
    return _fold_labels(col)
