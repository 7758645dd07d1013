"""Publish results for external consumers, with each rerun replacing the previous result.

Each run writes a new version under ``_versions``. Spark, Hive and Arrow skip underscore-prefixed
folders, so reading the output folder never mixes two runs. The only stable reference to the result
is an external table, which is pointed at each version once it is committed. Nothing is deleted.
"""

import logging

from pyspark.sql import DataFrame

from navledger.sources import catalog
from navledger.sources.batch_table import FIRST_BATCH, BatchTable, FileFormat

log = logging.getLogger(__name__)

_PUBLISHED_TABLE = "published"


def get_published_table_name(path: str) -> str:
    """Return the qualified table name of the result published at ``path``."""
    return f"{catalog.derive_database_name(path)}.{_PUBLISHED_TABLE}"


def publish(df: DataFrame, path: str, file_format: FileFormat) -> DataFrame:
    """Publish ``df`` as the current version at ``path`` and read it back."""
    spark = df.sparkSession
    database = catalog.derive_database_name(path)
    versions = BatchTable(
        spark, f"{path}/_versions", df.schema.toNullable().toDDL(), file_format
    )
    versions.replace(df)
    catalog.create_database(spark, database, path)
    catalog.set_table_location(database, _PUBLISHED_TABLE, versions)
    log.info(
        "published %s as the table %s",
        versions.current()[FIRST_BATCH],
        get_published_table_name(path),
    )
    return versions.read()
