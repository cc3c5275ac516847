"""Order roll-up: prepared lines -> the 36-column purchase order table.

One ``groupBy(orderNumber)`` with partial (map-side) aggregation is the only shuffle;
every derivation after it is a projection in the same code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from orderwright.functions.amounts import total_payment
from orderwright.functions.dates import date_key, parse_export_time
from orderwright.functions.keys import pad_phone
from orderwright.operators.cleaning import (
    add_placeholders,
    conform_schema,
    parse_timestamps,
    prepare_lines,
    surrogate_key,
)
from orderwright.schemas import (
    AMOUNT_DEFAULTS,
    DELIVERED_SENTINEL,
    ORDER_KEY,
    ORDER_KEY_LINE,
    ORDER_MAXES,
    ORDER_SCHEMA,
    ORDER_SUMS,
    ORDER_TIME_COLUMNS,
    PHONE_SOURCE,
    PLACEHOLDER_TYPES,
)

# Export columns holding time text, and the order column each becomes.
_TIME_SOURCES = {"createTime": "created_at", "updateTime": "updated_at",
                 "deliveredDate": "delivered_date"}


def rollup_orders(lines: DataFrame, keys: Sequence[str] = (ORDER_KEY_LINE,),
                  sums: Mapping[str, str] = ORDER_SUMS,
                  maxes: Mapping[str, str] = ORDER_MAXES,
                  parse_first: bool = False) -> DataFrame:
    """One row per ``keys``: sums of the amounts and an independent maximum per attribute.

    Text maxima compare by code point, so dates kept as text compare as text. With
    ``parse_first`` the three time columns are parsed per line and the latest real time
    wins instead. The phone maximum feeds both ``phone`` and ``customer_unified_key``.
    """
    aggs: list[Column] = []
    for src, dst in maxes.items():
        value = F.col(src)
        if parse_first and src in _TIME_SOURCES:
            value = parse_export_time(value)
        aggs.append(F.max(value).alias(dst))
    aggs += [F.sum(src).alias(dst) for src, dst in sums.items()]
    aggs.append(F.max(PHONE_SOURCE).alias("customer_unified_key"))
    return lines.groupBy(*keys).agg(*aggs)


def combine_rollups(parts: DataFrame, keys: Sequence[str] = (ORDER_KEY_LINE,)) -> DataFrame:
    """One roll-up from those of several shares of the lines: sums add up, and the highest maximum stays."""
    sums = set(ORDER_SUMS.values())
    values = [*ORDER_SUMS.values(), *ORDER_MAXES.values(), "customer_unified_key"]
    return parts.groupBy(*keys).agg(*[(F.sum if c in sums else F.max)(c).alias(c) for c in values])


def finish_orders(rolled: DataFrame, net: bool = False, parse_first: bool = False,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Derive the order columns from a roll-up and conform to the 36-column schema.

    Columns named in ``keep`` (further grouping keys) follow the 36 order columns.
    """
    derived: dict[str, Column] = {
        "Total_payment": total_payment("total_unit_price", "shipping_fee",
                                       "Total_discount" if net else None),
        "phone": pad_phone("customer_unified_key"),
    }
    out = rolled.withColumnRenamed(ORDER_KEY_LINE, ORDER_KEY).withColumns(derived)
    if not parse_first:
        out = parse_timestamps(out, ORDER_TIME_COLUMNS)
    out = out.withColumn("date_key", date_key("created_at"))
    out = surrogate_key(out, "purchase_order_id", [ORDER_KEY])
    out = add_placeholders(out, PLACEHOLDER_TYPES)
    return conform_schema(out, ORDER_SCHEMA, keep=keep)


def clean_orders(lines: DataFrame, *, null_tokens: Sequence[str] | None = None,
                 parse_first: bool = False, net: bool = False,
                 date_sentinel: str | None = DELIVERED_SENTINEL,
                 defaults: Mapping[str, int] | None = AMOUNT_DEFAULTS,
                 extra_keys: Sequence[str] = ()) -> DataFrame:
    """The whole cleaning job: order lines in, one typed purchase order per order number out.

    Options (defaults reproduce the established job):

    * ``null_tokens`` - text tokens treated as missing before the filter and the fills.
    * ``parse_first`` - parse times per line before taking the maximum.
    * ``net`` - subtract the seller discount from ``Total_payment``.
    * ``date_sentinel`` / ``defaults`` - per-line fills; ``None`` disables them.
    * ``extra_keys`` - further grouping columns (e.g. the export time of a change feed),
      kept after the 36 order columns.
    """
    prepared = prepare_lines(lines, null_tokens=null_tokens, date_sentinel=date_sentinel,
                             defaults=defaults)
    rolled = rollup_orders(prepared, keys=(ORDER_KEY_LINE, *extra_keys), parse_first=parse_first)
    return finish_orders(rolled, net=net, parse_first=parse_first, keep=extra_keys)
