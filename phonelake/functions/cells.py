"""Cell-level cleaning shared by every loader.

Export files are read with every cell as text. A cell that is exactly one of the spreadsheet
null tokens becomes NULL; any other cell loses leading and trailing white space. Tokens are
matched before stripping, so ``" NA "`` ends up as the text ``NA``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The texts that spreadsheet readers treat as a missing value, matched exactly and
# case-sensitively. The empty string is one of them.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode white space plus the four information separators U+001C..U+001F, which
# Python's str.strip also removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_RUNS = r"(?U)[\s\x{1c}-\x{1f}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cell(c: Column | str) -> Column:
    """The cell without leading and trailing white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_cell(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL for a missing cell or a null token, else the cell without surrounding white space."""
    c = _col(c)
    return F.when(c.isNull() | c.isin(*tokens), F.lit(None).cast("string")).otherwise(strip_cell(c))


def clean_columns(df: DataFrame, columns: list[str], tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Apply :func:`clean_cell` to the named text columns, keeping every other column."""
    wanted = set(columns)
    return df.select(*[clean_cell(c, tokens).alias(c) if c in wanted else F.col(c) for c in df.columns])


def collapse_spaces(c: Column | str) -> Column:
    """Turn every run of white space into one ASCII space."""
    return F.regexp_replace(_col(c), _RUNS, " ")


def normalize_header_name(c: Column | str) -> Column:
    """Header cell -> loader column name: full Unicode lower case, each U+0020 becomes '_'.

    Nothing is trimmed and other punctuation stays: 'Duration (Sec)' -> 'duration_(sec)',
    ' Time' -> '_time'.
    """
    return F.translate(F.lower(_col(c)), " ", "_")
