"""Free-text label normalisation: results, overtime, venue and phase."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlog.functions.text import strip

# Overtime flags after stripping and upper-casing.
OVERTIME_TRUE = ("YES", "Y", "1", "OT", "O/T", "T", "TRUE")
OVERTIME_FALSE = ("NO", "N", "0", "F", "FALSE")

# Round labels that mark a knockout match; every other label is group stage.
KNOCKOUT_ROUNDS = ("SF", "SEMIFINAL", "SEMI-FINAL", "FINAL", "F")



def _null_string() -> Column:
    return F.lit(None).cast("string")


def result_label(col: Column) -> Column:
    """'W' for text starting with W, 'L' for text starting with L, else null.

    Case and surrounding white space never matter; draws and junk are null.
    """
    s = F.upper(strip(col))
    return F.when(s.startswith("W"), F.lit("W")).when(s.startswith("L"), F.lit("L")).otherwise(_null_string())


def overtime_flag(col: Column, true_set=OVERTIME_TRUE, false_set=OVERTIME_FALSE) -> Column:
    """True, false or null from a free-text overtime flag."""
    s = F.upper(strip(col))
    return (
        F.when(s.isin(list(true_set)), F.lit(True))
        .when(s.isin(list(false_set)), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def venue_code(col: Column) -> Column:
    """'H' or 'A' from the upper-cased first character of the stripped text."""
    first = F.upper(F.substring(strip(col), 1, 1))
    return F.when(first.isin("H", "A"), first).otherwise(_null_string())


def phase_label(col: Column, knockout=KNOCKOUT_ROUNDS) -> Column:
    """'Knockout' for the knockout round labels, else (null too) 'Group'."""
    s = F.upper(strip(col))
    return F.when(s.isin(list(knockout)), F.lit("Knockout")).otherwise(F.lit("Group"))
