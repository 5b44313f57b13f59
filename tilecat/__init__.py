"""tilecat: Spark jobs for the metadata and usage data of a satellite-imagery archive.

The package turns dataset descriptions into STAC items (in batch or from a stream of
object-created events), builds and incrementally maintains the STAC catalog tree of a
bucket from its inventory, geolocates and summarises monthly download reports, and
reports on map-layer freshness and function invocation cost.

Every job is a DataFrame plan.  Entry points take a ``SparkSession`` and the folder that
holds the input tables (``<folder>/<table>.parquet``) and return a DataFrame.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]


def _ship_functions_by_value() -> None:
    """Send this package's Python functions to executors by value, so tasks need no install of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
