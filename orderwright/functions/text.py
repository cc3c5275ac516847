"""Text expressions: missing-value tokens, blanks and name folding."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Sequence[str]) -> Column:
    """Null where the text equals one of ``tokens`` exactly (case-sensitive, untrimmed)."""
    col = _col(c)
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)


# Empty or only white space: ASCII controls \t \n \v \f \r and Unicode space separators.
BLANK_PATTERN = r"^[\t\n\x0B\f\r\p{Z}]*$"


def is_blank(c: Column | str) -> Column:
    """True for text that is empty or only white space, ASCII or Unicode separators
    (null stays unknown)."""
    return F.regexp_like(_col(c), F.lit(BLANK_PATTERN))


_SPACE_RUN = re.compile(r"\s+")
# Vietnamese 'đ' is a letter of its own, not an accented 'd'; fold it too.
_D_STROKE = str.maketrans({"đ": "d"})


def fold_text(value: str | None) -> str | None:
    """Fold one name: NFC, trim, collapse white space, lower case, strip accents, 'đ' as 'd'."""
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = _SPACE_RUN.sub(" ", text).strip().lower()
    text = "".join(ch for ch in unicodedata.normalize("NFD", text)
                   if not unicodedata.combining(ch))
    return unicodedata.normalize("NFC", text.translate(_D_STROKE))


@F.pandas_udf(T.StringType())
def fold_name(values: pd.Series) -> pd.Series:
    """Arrow-batched :func:`fold_text`.

    Spark has no Unicode normalisation of its own, so this runs in Python; callers apply
    it to distinct, pre-aggregated names rather than to every row.
    """
    return values.map(fold_text, na_action="ignore")


def normalize_email(c: Column | str) -> Column:
    """Trimmed, lower-cased e-mail; empty text and the 'nan' token become null."""
    col = F.lower(F.regexp_replace(_col(c), r"^(?U)\s+|(?U)\s+$", ""))
    return F.when((col == "") | (col == "nan"), F.lit(None).cast("string")).otherwise(col)
