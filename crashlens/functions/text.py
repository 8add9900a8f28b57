"""Text normalisation for free-text and identifier columns.

Everything is a built-in Spark expression (Java regular expressions), so it runs inside
code generation on the executors. ``(?U)`` makes ``\\s`` match Unicode white space,
such as no-break spaces, not only ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term of a free-text note: a maximal run of Unicode letters.
TERM_PATTERN = r"\p{L}+"


def normalise_text(col: str) -> Column:
    """Trim white space, collapse inner runs of it to one space and upper-case.

    Accents are kept, so ``CONDUCCIÓN`` and ``CONDUCCION`` stay apart. Null stays null.
    """
    collapsed = F.regexp_replace(F.col(col), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.upper(trimmed)


def normalise_vin(col: str = "VIN") -> Column:
    """VIN compared as one vehicle: surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def terms(col: str) -> Column:
    """Array of upper-cased letter runs of ``col``; digits and punctuation separate them."""
    return F.transform(F.regexp_extract_all(F.col(col), F.lit(TERM_PATTERN), 0), lambda t: F.upper(t))
