"""Column expressions shared by the operators."""

from barcast.functions.parsing import parse_bar_time, parse_number
from barcast.functions.timecols import from_wall_seconds, wall_seconds

__all__ = ["parse_bar_time", "parse_number", "wall_seconds", "from_wall_seconds"]
