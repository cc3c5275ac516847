"""Column expressions used by the operators; all evaluate on the JVM."""

from orderwright.functions.amounts import total_payment
from orderwright.functions.dates import (
    case_flag,
    date_key,
    format_month,
    hours_between,
    month_plus_year,
    parse_export_time,
    parse_long_date,
)
from orderwright.functions.keys import name_based_uuid, pad_phone, random_uuid
from orderwright.functions.text import fold_name, is_blank, normalize_email, null_if_token

__all__ = [
    "total_payment",
    "case_flag", "date_key", "format_month", "hours_between", "month_plus_year",
    "parse_export_time", "parse_long_date", "name_based_uuid", "pad_phone", "random_uuid",
    "fold_name", "is_blank", "normalize_email", "null_if_token",
]
