"""Table operators: filters, joins, dedup, reshaping and profiling."""

from carelake.operators.profiling import (
    array_profile,
    column_profile,
    date_summary,
    duplicate_audit,
    reconcile,
    value_distribution,
)
from carelake.operators.relational import (
    cap_sequence,
    cast_columns,
    conform,
    count_distinct,
    distinct_values,
    drop_null,
    fill_defaults,
    drop_values,
    head,
    keep_last,
    left_join_marked,
    match_audit,
    natural_left_join,
    project,
    recode_columns,
    select_periods,
    union_by_name,
    with_constants,
)
from carelake.operators.reshape import expand_codes, pivot_slots, unpivot_paired, unpivot_slots

__all__ = [
    "cap_sequence",
    "cast_columns",
    "conform",
    "count_distinct",
    "distinct_values",
    "drop_null",
    "fill_defaults",
    "project",
    "recode_columns",
    "with_constants",
    "array_profile",
    "column_profile",
    "date_summary",
    "drop_values",
    "duplicate_audit",
    "expand_codes",
    "head",
    "keep_last",
    "left_join_marked",
    "match_audit",
    "natural_left_join",
    "pivot_slots",
    "reconcile",
    "select_periods",
    "union_by_name",
    "unpivot_paired",
    "unpivot_slots",
    "value_distribution",
]
