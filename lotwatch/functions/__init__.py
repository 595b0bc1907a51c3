"""Column expressions shared by the reports. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from lotwatch.functions.columns import (ascii_label, convert_zone, format_line, format_rows,
                                        horizon_bounds, hours_before, html_escape, is_status,
                                        listing_label, normalized, null_default, pick_by_flag,
                                        text_of, utilization_pct, utilization_denominator)

__all__ = ["ascii_label", "convert_zone", "format_line", "format_rows", "horizon_bounds",
           "hours_before", "html_escape", "is_status", "listing_label", "normalized",
           "null_default", "pick_by_flag", "text_of", "utilization_denominator",
           "utilization_pct"]
