"""matchlog: match-log analytics on Spark.

Cleans raw match records, breaks results down, rates every log with Elo,
scores win probabilities, and summarises recent form, upsets and scouting.
Every operator takes and returns a DataFrame and treats each team's log
as an independent unit of work, so thousands of logs run in parallel.
"""

from matchlog.schema import MATCH_ORDER_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS

__all__ = ["MATCH_ORDER_COLUMNS", "NUMERIC_COLUMNS", "REQUIRED_COLUMNS"]
