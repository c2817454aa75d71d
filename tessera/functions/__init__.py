"""Column expressions shared by the operators and plans."""

from tessera.functions.calendar import day_of, weekday_name
from tessera.functions.stats import exact_moments, finish_moments

__all__ = ["day_of", "weekday_name", "exact_moments", "finish_moments"]
