"""Column expressions: the scalar building blocks of every operator.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from matchlog.functions.dates import format_day, iso_timestamp
from matchlog.functions.elo import elo_update, expected_score
from matchlog.functions.labels import overtime_flag, phase_label, result_label, venue_code
from matchlog.functions.numbers import lenient_int, rnd, safe_ratio
from matchlog.functions.text import null_tokens_to_null, strip

__all__ = [
    "elo_update", "expected_score", "format_day", "iso_timestamp", "lenient_int", "null_tokens_to_null",
    "overtime_flag", "phase_label", "result_label", "rnd", "safe_ratio",
    "strip", "venue_code",
]
