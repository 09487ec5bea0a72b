"""Text cleaning: trimming, status canonicalisation and code normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every text value: the space, the
# no-break space, the Ogham space mark, the en quad through the hair space
# (U+2000 to U+200A), the narrow no-break space, the medium mathematical space
# and the ideographic space. Tabs and newlines are deliberately kept.
TRIM_CHARACTERS = (
    "   "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "  　"
)

# Canonical spellings of the three known statuses, keyed by their lower case.
CANONICAL_STATUSES = {"open": "Open", "completed": "Completed", "canceled": "Canceled"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip the space characters above from both ends; '' stays ''."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def normalize_code(c) -> Column:
    """Trim and upper-case a short request code."""
    return F.upper(trim_text(c))


def canonical_status(c) -> Column:
    """Map any casing of the known statuses to their canonical spelling.

    Other values are only trimmed, so stray statuses stay visible.
    """
    trimmed = trim_text(c)
    lowered = F.lower(trimmed)
    expr = None
    for low, canon in CANONICAL_STATUSES.items():
        expr = (F.when(lowered == low, F.lit(canon)) if expr is None
                else expr.when(lowered == low, F.lit(canon)))
    return expr.otherwise(trimmed)
