"""Column expressions shared by the operators."""

from martsmith.functions.columns import (
    coalesce_default,
    date_shift,
    missing_ratio,
    valid_on,
)

__all__ = ["coalesce_default", "date_shift", "missing_ratio", "valid_on"]
