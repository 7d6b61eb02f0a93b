"""Name normalization for matching and comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DESIGNATION = r"\(([^()]++)\) *+\z"


def designation(name: Column | str) -> Column:
    """Extract the text in a name's trailing parentheses, as in ``2000417 (2011 KBQ12)``, or null."""
    return F.get(F.regexp_extract_all(name, F.lit(_DESIGNATION), 1), 0)


def plain_name(name: Column | str) -> Column:
    """Normalize a name by trimming it, collapsing repeated spaces and lowercasing it."""
    single_spaced = F.regexp_replace(F.trim(name), " {2,}", " ")
    # Use an explicit collation so the result does not depend on the executor locale (e.g. Turkish).
    return F.lower(F.collate(single_spaced, "UNICODE")).cast("binary").cast("string")
