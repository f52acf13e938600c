"""Identifier and identifier-type cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a roster entry: space, tab, CR, LF.
# Spark's trim() only removes spaces, so a regular expression is used.
_EDGE_WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Entry text with surrounding spaces, tabs, CR and LF removed.

    Blank entries become null so that one ``isNotNull`` filter drops both
    null and blank entries. Inner white space and case are kept.
    """
    t = F.regexp_replace(_col(c), _EDGE_WHITESPACE, "")
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def normalize_id_type(c) -> Column:
    """Map a typed identifier type to the lookup namespace.

    Trimmed and lower-cased; ``cas`` and ``casrn`` mean ``name`` (CAS numbers
    are looked up as names) and ``canonical smiles`` means ``smiles``. Other
    values pass through trimmed and lower-cased.
    """
    t = F.lower(F.regexp_replace(_col(c), _EDGE_WHITESPACE, ""))
    return (
        F.when(t.isin("cas", "casrn"), F.lit("name"))
        .when(t == F.lit("canonical smiles"), F.lit("smiles"))
        .otherwise(t)
    )


def cid_from_text(c) -> Column:
    """Compound id named by a compound-id roster entry.

    The text must be decimal digits only (a leading zero is allowed);
    anything else, or a number too large for a long, names no compound.
    """
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
