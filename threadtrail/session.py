"""Spark session builders tuned for these jobs. The settings do not affect results."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(app_name: str) -> SparkSession:
    """Create a session for a job launched by ``spark-submit``, which sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(cores: int = 8, driver_memory: str = "8g") -> SparkSession:
    """Create a local session for tests and experiments.

    Intermediate results go to the system temp folder unless a shared folder is configured.
    """
    local_conf = {
        "spark.driver.memory": driver_memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("threadtrail")
    spark = builder.config(map=SPARK_CONF | local_conf).getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark = builder.config(
            "spark.checkpoint.dir", tempfile.gettempdir()
        ).getOrCreate()
    return spark


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Override session settings for the duration of the block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
