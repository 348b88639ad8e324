"""Column expressions for classifying and parsing action log rows.

The log has no action type column, so the type is inferred from the first populated field: clicked
category (click), ordered categories (order), paid categories (payment), then keyword (search). Any
other row is a page view. The predicates use the raw columns to allow predicate pushdown.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel the log uses for a missing clicked category, clicked product or city.
NO_ID = -1


def is_click() -> Column:
    return F.col("click_category_id") != NO_ID


def is_product_click() -> Column:
    return is_click() & (F.col("click_product_id") != NO_ID)


def is_order() -> Column:
    return ~is_click() & F.col("order_category_ids").isNotNull()


def _is_neither_click_nor_order() -> Column:
    return ~is_click() & F.col("order_category_ids").isNull()


def is_payment() -> Column:
    return _is_neither_click_nor_order() & F.col("pay_category_ids").isNotNull()


def is_search() -> Column:
    return (
        _is_neither_click_nor_order()
        & F.col("pay_category_ids").isNull()
        & F.col("search_keyword").isNotNull()
    )


def action_type() -> Column:
    """Classify each row as ``click``, ``order``, ``pay``, ``search`` or ``view``."""
    return (
        F.when(is_click(), "click")
        .when(is_order(), "order")
        .when(is_payment(), "pay")
        .when(is_search(), "search")
        .otherwise("view")
    )


def has_session() -> Column:
    return F.col("session_id").isNotNull() & (F.col("session_id") != "")


def parse_id_list(text: Column | str) -> Column:
    """Split on commas and drop empty items, preserving whitespace, order and duplicates."""
    return F.array_remove(F.split(text, ","), "")


def normalize_keyword(text: Column | str) -> Column:
    """Lowercase and trim a search keyword, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")
