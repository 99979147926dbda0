"""staffcast: contact-centre workforce planning on Spark.

The package turns raw agent-queue exports into gap-free daily call tables,
cleans and smooths daily volume series, builds calendar features, trains and
ensembles volume forecasts with Spark MLlib, applies business adjustments,
compares each day with the matching weekday of earlier years and reports
headcount from a staff roster.

Layout:

* ``functions``  - column expressions (parsing, dates, text rules)
* ``sources``    - readers and writers (Parquet tables, CSV folders, workbooks, snapshots)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks
* ``plans``      - end-to-end jobs, one function per report, taking ``(spark, data_dir)``
* ``streaming``  - incremental ingestion of export files with Structured Streaming
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Spark tasks travel with the task, so that workers need no
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
