"""Parsing of sales time text into an instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sales time forms: a date, optionally followed by a space or 'T', a
# clock time, an optional fraction of a second and an optional zone ('Z' or a
# +HH:MM / -HH:MM offset). Text without a zone is UTC; a date alone is midnight.
SALES_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?)?$"
)


def parse_sales_time(text: Column | str) -> Column:
    """Timestamp of a sales time text, or NULL when it is not one of the accepted forms.

    One regular expression checks the form; the text is then rewritten with
    plain string functions to a canonical zoned form ('T' becomes a space, a
    date alone gets midnight, text without a zone gets 'Z') and cast with
    ``try_cast``, which rejects impossible dates and clock times instead of
    failing the job. The result does not depend on the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    canonical = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00Z"))).otherwise(
        F.concat(F.translate(text, "T", " "), F.when(zoned, F.lit("")).otherwise(F.lit("Z")))
    )
    return F.when(text.rlike(SALES_TIME_PATTERN), canonical.try_cast("timestamp"))
