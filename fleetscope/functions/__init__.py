"""Column expressions shared by the operators."""

from fleetscope.functions.asof import current_at
from fleetscope.functions.columns import (
    broadcast_if_small,
    before_first_colon,
    before_last_colon,
    bytes_text,
    exact_sum,
    kill_sql,
    join_on,
    latest_per,
    one_line,
    round_half_up,
    tso_to_timestamp,
    whole_seconds_between,
)
from fleetscope.functions.dedup import distinct_rows
