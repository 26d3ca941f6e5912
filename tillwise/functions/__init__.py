"""Column expressions shared by every operator (all built-in, JVM-side)."""

from tillwise.functions.expressions import (
    MONEY_SCALE,
    epoch_day,
    from_epoch_day,
    is_valid_sale,
    latest_value,
    line_amount,
    local_day,
    money,
    money_merge,
    money_sum,
    money_to_double,
    money_total,
    month_key,
    months_between_keys,
    parse_bound,
    recency_days,
    utc_text,
)
