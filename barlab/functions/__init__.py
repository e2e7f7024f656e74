"""Column-expression helpers shared by the operators."""

from barlab.functions.columns import (
    normalize_symbol,
    quarter_hour_start,
    safe_div,
    week_start,
    week_start_date,
)

__all__ = ["normalize_symbol", "quarter_hour_start", "safe_div", "week_start", "week_start_date"]
