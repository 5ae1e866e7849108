"""DataFrame-to-DataFrame operators.

Each operator takes ``keys`` naming the columns that identify one log (by
default ``("team_id",)``); every key value is processed independently.
"""
