"""Code-to-label lookups for account types, listed cities and platforms.

The defaults are the labels the account reports have always used; a table
folder may carry its own versions (``type_labels``, ``city_labels``,
``platform_labels``), which take precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import CITY_LABELS, PLATFORM_LABELS, TYPE_LABELS, read_table

# Account type codes and their labels.
TYPES = [(0, "active"), (1, "non-active"), (2, "bot"), (3, "deleted"), (4, "banned")]

# The ten listed cities of the city reports (city id, title).
CITIES = [
    (1, "Moscow"),
    (2, "Saint Petersburg"),
    (314, "Kyiv"),
    (49, "Ekaterinburg"),
    (99, "Novosibirsk"),
    (60, "Kazan"),
    (183, "Almaty"),
    (282, "Minsk"),
    (72, "Krasnodar"),
    (123, "Samara"),
]

# Last-used platform codes and their names.
PLATFORMS = [
    (1, "mobile web"),
    (2, "iPhone"),
    (3, "iPad"),
    (4, "Android"),
    (5, "Windows Phone"),
    (6, "Windows 10"),
    (7, "full site"),
]

# Label tables are broadcast to every task; only tables whose stored files are
# at most this large are (compressed Parquet, so well under the broadcast
# limit in memory).
MAX_LABEL_BYTES = 1 << 20


def default_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TYPES, "user_type int, type string")


def default_cities(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CITIES, "city_id int, title string")


def default_platforms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PLATFORMS, "platform int, platform_name string")


def types(spark: SparkSession, root: str | None = None) -> DataFrame:
    return read_table(spark, root, TYPE_LABELS) if root else default_types(spark)


def cities(spark: SparkSession, root: str | None = None) -> DataFrame:
    return read_table(spark, root, CITY_LABELS) if root else default_cities(spark)


def platforms(spark: SparkSession, root: str | None = None) -> DataFrame:
    return read_table(spark, root, PLATFORM_LABELS) if root else default_platforms(spark)


def stored_bytes(df: DataFrame) -> int | None:
    """Total size of the files a DataFrame reads, or None when it reads none."""
    files = df.inputFiles()
    if not files:
        return None
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        path = jvm.org.apache.hadoop.fs.Path(f)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def lookup(df: DataFrame, max_bytes: int = MAX_LABEL_BYTES) -> DataFrame:
    """Mark a label table for broadcast once its size is proven small.

    The bound comes from file metadata, without running a job: a table read
    from files is broadcast when its files total at most ``max_bytes``. For
    anything else Spark decides by its own estimate and threshold.
    """
    size = stored_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def label_tables(types_df: DataFrame, cities_df: DataFrame, platforms_df: DataFrame) -> DataFrame:
    """All three lookups as one ``(kind, code, label)`` table."""
    return (
        types_df.select(F.lit("type").alias("kind"), F.col("user_type").cast("int").alias("code"), F.col("type").alias("label"))
        .unionByName(
            cities_df.select(F.lit("city").alias("kind"), F.col("city_id").cast("int").alias("code"), F.col("title").alias("label"))
        )
        .unionByName(
            platforms_df.select(
                F.lit("platform").alias("kind"), F.col("platform").cast("int").alias("code"), F.col("platform_name").alias("label")
            )
        )
    )
