"""Column expressions used by the operators; none needs a Python UDF."""

from adloom.functions.dates import (
    compact_date, month_label, month_start, to_compact, trailing_window, week_label,
    week_number,
)
from adloom.functions.labels import performance_tier, result_to_json
from adloom.functions.numeric import (
    micros_to_units, nan_to_null, positive_ratio, round_half_away, safe_ratio,
)
from adloom.functions.text import (
    contains_any, extract_hashtags, iso_duration_seconds, parse_key_value_lines,
    replace_keywords, seconds_to_hms, url_page_title,
)

__all__ = [
    "compact_date", "contains_any", "extract_hashtags", "iso_duration_seconds",
    "micros_to_units", "month_label", "month_start", "nan_to_null", "parse_key_value_lines",
    "performance_tier", "positive_ratio", "replace_keywords", "result_to_json",
    "round_half_away", "safe_ratio", "seconds_to_hms", "to_compact", "trailing_window",
    "url_page_title", "week_label", "week_number",
]
