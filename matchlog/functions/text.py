"""String helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping labels and numbers: the
# set Python's str.strip removes. ASCII tab, line feed, vertical tab, form
# feed, carriage return, the separators 0x1C-0x1F, space; then NEL, no-break
# space, ogham space mark, the spaces U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20,
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Field texts read as missing values, as pandas reads them by default.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN",
    "-nan", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)


def strip(col: Column) -> Column:
    """Drop leading and trailing white space (tabs and Unicode spaces too).

    ``btrim`` with an explicit character set: plain ``trim`` only removes
    ASCII spaces, and a regular expression is several times slower.
    """
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def null_tokens_to_null(col: Column, tokens=NULL_TOKENS) -> Column:
    """Return null where the whole field equals one of the missing-value tokens."""
    return F.when(col.isin(list(tokens)), F.lit(None).cast("string")).otherwise(col)
