"""Output formatting for composite keys.

Key parts stay in separate columns during processing, since a value may contain the separator. They
are concatenated for output only and never parsed back.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _concat_columns(separator: str, *columns: str) -> Column:
    return F.concat_ws(separator, *(F.col(name).cast("string") for name in columns))


def page_flow_label() -> Column:
    """Format a page transition, e.g. ``1-2``."""
    return _concat_columns("-", "from_page", "to_page")


def counter_key() -> Column:
    """Build the key for a per-user click counter: ``<yyyy-MM-dd>_<user>_<ad>``."""
    return _concat_columns("_", "day", "user_id", "ad_id")


def city_total_key() -> Column:
    """Build the key for a per-city ad total: ``<yyyy-MM-dd>_<area>_<city>_<ad>``."""
    return _concat_columns("_", "day", "area", "city", "ad_id")
