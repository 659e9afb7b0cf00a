"""exportlake: Spark jobs over bulk data-set exports of a learning platform.

The library mirrors folders of zipped CSV exports into typed Parquet tables,
keeps the mirror current across snapshot generations, runs reports over the
typed tables, reconciles two snapshots of the same data sets, and chooses the
newest full extract of each data set from a stored export catalog.

Every public function takes and returns Spark DataFrames (or takes a
SparkSession plus paths); nothing collects data rows to the driver.
"""

__version__ = "0.1.0"
