"""Line-level cleaning operators: projections, required-field filter, token nulling, fills.

Each operator is a plain ``DataFrame -> DataFrame`` function, so they chain with
``df.transform`` and stay one projection / filter for Catalyst to push into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from orderwright.functions.dates import parse_export_time
from orderwright.functions.keys import name_based_uuid, random_uuid
from orderwright.functions.text import null_if_token
from orderwright.schemas import (
    AMOUNT_DEFAULTS,
    DELIVERED_SENTINEL,
    EXPORT_TIME_FORMAT,
    NAN_TOKENS,
    REQUIRED_COLUMNS,
    TEXT_FILL_COLUMNS,
    TEXT_FILL_VALUE,
)


def required_present(cols: Sequence[str] = tuple(REQUIRED_COLUMNS)):
    """Condition that every column in ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_columns(df: DataFrame, cols: Sequence[str] = tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (text tokens such as 'nan' are not null)."""
    return df.where(required_present(cols))


def missing_required(df: DataFrame, cols: Sequence[str] = tuple(REQUIRED_COLUMNS),
                     reason_col: str = "missing") -> DataFrame:
    """Rows that :func:`require_columns` drops, with the names of their null columns.

    ``reason_col`` joins the null column names with ',' in the order of ``cols``.
    """
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.where(any_null).withColumn(reason_col, missing)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def nullify_tokens(df: DataFrame, tokens: Sequence[str] = tuple(NAN_TOKENS),
                   cols: Iterable[str] | None = None) -> DataFrame:
    """Turn text exactly equal to one of ``tokens`` into null, in every string column.

    Matching is case-sensitive and untrimmed; non-text columns are untouched.
    """
    targets = [c for c in (cols or string_columns(df)) if c in string_columns(df)]
    return df.withColumns({c: null_if_token(c, tokens) for c in targets})


def nullify_null_text(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn the literal text 'null' into a real null in every string column."""
    return nullify_tokens(df, ["null"], cols)


def fill_text(df: DataFrame, cols: Sequence[str] = tuple(TEXT_FILL_COLUMNS),
              value: str = TEXT_FILL_VALUE) -> DataFrame:
    """Fill nulls of the text columns ``cols`` with ``value``."""
    return df.na.fill(value, list(cols))


def fill_date_sentinel(df: DataFrame, col: str = "deliveredDate",
                       value: str = DELIVERED_SENTINEL) -> DataFrame:
    """Fill a null date text with a sentinel date text before parsing."""
    return df.na.fill(value, [col])


def fill_amounts(df: DataFrame, defaults: Mapping[str, int] = AMOUNT_DEFAULTS) -> DataFrame:
    """Fill null amounts per line with the given defaults."""
    return df.na.fill(dict(defaults))


def fill_matching_type(df: DataFrame, value, cols: Sequence[str]) -> DataFrame:
    """Fill ``value`` into nulls of ``cols``, touching only columns of the value's type.

    A number filled into a text column changes nothing; no value is cast.
    """
    return df.na.fill(value, list(cols))


def add_placeholders(df: DataFrame, types: Mapping[str, T.DataType]) -> DataFrame:
    """Add all-null columns, each with a storable type."""
    return df.withColumns({c: F.lit(None).cast(t) for c, t in types.items()})


def parse_timestamps(df: DataFrame, cols: Sequence[str], fmt: str = EXPORT_TIME_FORMAT) -> DataFrame:
    """Parse the text columns ``cols`` as timestamps in ``fmt``; text that does not fit gives null."""
    return df.withColumns({c: parse_export_time(c, fmt) for c in cols})


def constant_columns(df: DataFrame, values: Mapping[str, tuple[object, T.DataType | str]]
                     ) -> DataFrame:
    """Add constant columns: name -> (value, type), e.g. ``{"is_current": (1, "int")}``."""
    return df.withColumns({c: F.lit(v).cast(t) for c, (v, t) in values.items()})


def surrogate_key(df: DataFrame, name: str, from_cols: Sequence[str] | None = None) -> DataFrame:
    """Add a UUID key column: name-based (stable across runs) from ``from_cols``, else random."""
    key = name_based_uuid(*from_cols) if from_cols else random_uuid()
    return df.withColumn(name, key)


def conform_schema(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Select the schema's columns in its order, cast to its types; ``keep`` columns follow."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *[F.col(k) for k in keep])


def prepare_lines(lines: DataFrame, null_tokens: Sequence[str] | None = None,
                  required: Sequence[str] = tuple(REQUIRED_COLUMNS),
                  text_fill_cols: Sequence[str] = tuple(TEXT_FILL_COLUMNS),
                  date_sentinel: str | None = DELIVERED_SENTINEL,
                  defaults: Mapping[str, int] | None = AMOUNT_DEFAULTS) -> DataFrame:
    """Lines ready for the roll-up: optional token nulling, required-field filter, fills.

    Repeated lines are kept; every column not named by a fill keeps its value.
    """
    df = lines
    if null_tokens:
        df = nullify_tokens(df, null_tokens)
    df = require_columns(df, required)
    df = fill_text(df, text_fill_cols)
    if date_sentinel is not None:
        df = fill_date_sentinel(df, value=date_sentinel)
    if defaults:
        df = fill_amounts(df, defaults)
    return df
