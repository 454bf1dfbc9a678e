"""Text expressions: cleaning, extraction, names and JSON rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters removed by review cleaning: everything except letters and digits of any
# script (categories L and N), underscore, whitespace (category Z, U+0009-U+000D,
# U+001C-U+001F, U+0085) and the four marks , . ! ?
CLEAN_TEXT_REMOVED = r"[^\p{L}\p{N}_\p{Z}\x09-\x0D\x1C-\x1F\x85,.!?]"


def clean_text(col: Column | str) -> Column:
    """Strip a text to letters, digits, underscore, whitespace and ``,.!?``.

    Emoji, variation selectors, combining marks, hyphens, apostrophes and quotes go.
    The class is Unicode-aware, so accented and Cyrillic letters stay. Idempotent.
    """
    return F.regexp_replace(col, CLEAN_TEXT_REMOVED, "")


def codepoint_length(col: Column | str) -> Column:
    """Number of Unicode code points (not UTF-16 units) in a string."""
    return F.length(col)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last`` where a missing part counts as empty text."""
    return F.concat(F.coalesce(F.col(first) if isinstance(first, str) else first, F.lit("")),
                    F.lit(" "),
                    F.coalesce(F.col(last) if isinstance(last, str) else last, F.lit("")))


def extract_int(col: Column | str, pattern: str, group: int = 1, type_: str = "long") -> Column:
    """Regex capture group converted to an integer; NULL when there is no match or the
    digits overflow. ``'$25.9 Billion'`` with ``r'\\$(\\d+)'`` gives 25."""
    text = F.regexp_extract(col, pattern, group)
    return F.when(text != "", text).try_cast(type_)


def leading_int(col: Column | str, marker: str = "#") -> Column:
    """The integer right after the first ``marker`` in a label (``'Room #12'`` -> 12),
    NULL when the first marker is not followed by digits."""
    return extract_int(col, "^[^" + marker + "]*" + marker + r"(\d+)", 1, "decimal(38,0)")


def fill_missing(df: DataFrame, token: str = "-") -> DataFrame:
    """Replace NULL by ``token`` in every text column; other columns are unchanged."""
    return df.select([
        F.coalesce(F.col(f.name), F.lit(token)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])
