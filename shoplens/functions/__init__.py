"""Column expressions shared by the operators (money, ratios, time text)."""

from shoplens.functions.money import avg_money, money_sum, percent, ratio_half_up
from shoplens.functions.timetext import (
    iso_local_text,
    month_key,
    month_label,
    session_file_number,
    hour_start,
)

__all__ = [
    "avg_money",
    "money_sum",
    "percent",
    "ratio_half_up",
    "iso_local_text",
    "month_key",
    "month_label",
    "session_file_number",
    "hour_start",
]
