"""Schema definitions and validation for the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
CLICK_LOG = "ad_click_log"
BLACKLIST = "ad_blacklist"
CLICK_COUNTERS = "ad_click_counter"
CONDITIONS = "report_condition"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    ACTIONS: _schema(
        date=StringType(),
        user_id=LongType(),
        session_id=StringType(),
        page_id=LongType(),
        action_time=StringType(),
        search_keyword=StringType(),
        click_category_id=LongType(),
        click_product_id=LongType(),
        order_category_ids=StringType(),
        order_product_ids=StringType(),
        pay_category_ids=StringType(),
        pay_product_ids=StringType(),
        city_id=LongType(),
    ),
    USERS: _schema(
        user_id=LongType(),
        username=StringType(),
        name=StringType(),
        age=IntegerType(),
        professional=StringType(),
        gender=StringType(),
    ),
    PRODUCTS: _schema(
        product_id=LongType(), product_name=StringType(), extend_info=StringType()
    ),
    CITIES: _schema(city_id=LongType(), city_name=StringType(), area=StringType()),
    CLICK_LOG: _schema(
        record_id=LongType(), received_at=TimestampType(), value=StringType()
    ),
    BLACKLIST: _schema(user_id=StringType()),
    CLICK_COUNTERS: _schema(counter_key=StringType(), click_count=LongType()),
    CONDITIONS: _schema(condition_id=LongType(), params=StringType()),
}


class SchemaMismatch(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the schema of ``table`` and select only those columns, by name."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
    return df.select(*SCHEMAS[table].names)
