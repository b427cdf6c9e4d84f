"""Entry point for ingesting source tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crossdock.sources.ingest import SourceStore
from crossdock.sources.schemas import SOURCE_SCHEMAS
from crossdock.sources.scratch import create_scratch_dir
from crossdock.sources.tables import read_tables


def ingest_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source tables and return the valid and quarantined row counts by table and status."""
    store = SourceStore(spark, create_scratch_dir(spark, "sources"))
    store.ingest(read_tables(spark, data_dir, verify=SOURCE_SCHEMAS))
    return store.row_counts()
