"""Column builders: null tokens, recodes, dates, ratios and periods."""

from carelake.functions.columns import (
    concat_keys,
    fill_unmatched,
    guarded_ratio,
    map_lookup,
    null_if_token,
    plain_number,
    per_case_average,
    ratio_display,
    recode_exact,
    recode_substrings,
    rolling_year,
    string_prefix,
)
from carelake.functions.dates import (
    age_in_days,
    age_in_years,
    days_to_timestamp_ntz,
    is_bad_date_text,
    length_of_stay,
    parse_date,
)

__all__ = [
    "age_in_days",
    "age_in_years",
    "concat_keys",
    "days_to_timestamp_ntz",
    "fill_unmatched",
    "guarded_ratio",
    "is_bad_date_text",
    "length_of_stay",
    "map_lookup",
    "null_if_token",
    "plain_number",
    "parse_date",
    "per_case_average",
    "ratio_display",
    "recode_exact",
    "recode_substrings",
    "rolling_year",
    "string_prefix",
]
