"""Spark session setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(app_name: str = "kinledger") -> SparkSession:
    """Get or create a Spark session. Cluster size and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
