"""Infrastructure-fragility analytics on Spark.

Timetable headways, service calendars, road criticality, flood exposure,
heatwave severity and composite fragility scores, all expressed as
DataFrame-to-DataFrame functions. Region, feed, date, clock window and event
are ordinary columns, so one job covers any number of each.

Layout:

* ``sources``   -- reading the input tables and raw feed text; writing stores and reports.
* ``functions`` -- column expressions (clock text, geometry, statistics).
* ``operators`` -- reusable DataFrame operators (headways, calendars, graphs, ...).
* ``plans``     -- complete jobs: ``job(spark, data_dir, ...) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive this package's functions by value, so pandas UDFs and
# mapInPandas steps run without the package being installed on executors.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
