"""Text column expressions: missing-value tokens, stripping and display casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the exports use for "no value"; together with null they count as missing.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Leading or trailing white space in the Unicode sense, plus the ASCII separator
# controls that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# A maximal run of letters and digits, or a maximal run of anything else.
_WORD_OR_GAP = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def is_missing_text(col: Column) -> Column:
    """True when a text value is null or one of the missing-value tokens; never null."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def lower_strip(col: Column) -> Column:
    """Lower-case (Unicode rules) and strip; null stays null."""
    return strip_space(F.lower(col))


def title_case(col: Column) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    Other characters stay and separate words, so ``d'oeste`` becomes ``D'Oeste`` and
    ``mogi-açu`` becomes ``Mogi-Açu``. Spark's own ``initcap`` splits on spaces only.
    """
    pieces = F.regexp_extract_all(col, F.lit(_WORD_OR_GAP), 0)
    cased = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
