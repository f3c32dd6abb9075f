"""Column expressions. All are built-in Spark SQL functions, so they stay inside
whole-stage code generation."""
from fleetscope.functions.names import column_name_of, column_name_expr
from fleetscope.functions.parsing import parse_timestamp, parse_value, strip_ws, host_of
from fleetscope.functions.timebuckets import floor_time

__all__ = [
    "column_name_of",
    "column_name_expr",
    "parse_timestamp",
    "parse_value",
    "strip_ws",
    "host_of",
    "floor_time",
]
