"""Warehouse extracts over JDBC, read in parallel slices with a statement time limit.

Only the scan is remote; every rule then runs in Spark.  A relation or a query
is split into ``num_partitions`` ranges of a numeric or date column so each
executor reads one slice, and ``query_timeout`` bounds every statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_TIMEOUT_SECONDS = 600


def read_warehouse(spark: SparkSession, url: str, relation: str | None = None,
                   query: str | None = None, partition_column: str | None = None,
                   lower_bound=None, upper_bound=None, num_partitions: int = 8,
                   query_timeout: int = STATEMENT_TIMEOUT_SECONDS, fetch_size: int = 10_000,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Load ``relation`` (or the result of ``query``) in parallel slices.

    With ``partition_column`` and bounds, Spark issues one range query per slice;
    without them the extract is a single statement.  Credentials come in
    ``properties`` (``user``, ``password``, ``driver``), never in code.
    """
    if (relation is None) == (query is None):
        raise ValueError("give exactly one of relation or query")
    reader = (spark.read.format("jdbc").option("url", url)
              .option("queryTimeout", str(query_timeout)).option("fetchsize", str(fetch_size)))
    source = relation if relation is not None else f"({query}) AS extract"
    reader = reader.option("dbtable", source)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("partitioned extracts need lower_bound and upper_bound")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
