"""Reader for the stored ad-click log."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators.ad_clicks import parse_clicks
from clickloom.sources.schemas import CLICK_LOG
from clickloom.sources.tables import read_table


def read_clicks(spark: SparkSession, source: str, zone: str = "UTC") -> DataFrame:
    """Read and parse the stored click log, skipping malformed lines."""
    return parse_clicks(read_table(spark, source, CLICK_LOG), zone)
