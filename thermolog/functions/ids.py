"""Device id checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Canonical device id: lower-case UUID text, 8-4-4-4-12 hexadecimal digits.
CANONICAL_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def is_canonical_device_id(c) -> Column:
    """True when the id is exactly a lower-case UUID with nothing around it."""
    col = F.col(c) if isinstance(c, str) else c
    # rlike with ^...$ anchors; the length test rules out a trailing newline match.
    return (F.length(col) == 36) & col.rlike(CANONICAL_UUID_PATTERN)
