"""keypool: daily demand on a shared pool of content licence keys, on Spark.

The package turns raw viewing logs, key requests, a title catalogue and
subscription records into an exact count of distinct customers needing a key
per day, and builds profiling, descriptive statistics, outlier detection,
trend, forecasting and capacity reports on that series.  Everything is written
with the DataFrame and Structured Streaming APIs so that Spark plans and
distributes the work.

Layout:

* ``config``      -- parameters of the analysis (window, packages, capacity).
* ``schemas``     -- declared schemas of the five input tables.
* ``session``     -- session settings and the shared working folder.
* ``sources``     -- readers, typed ingest, CSV exchange and table sinks.
* ``functions``   -- column expressions (request-day parsing, calendar labels,
                     statistics aggregates).
* ``operators``   -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``       -- end-to-end jobs over a folder of input tables.
* ``streaming``   -- Structured Streaming versions of the demand count and of
                     the key-request ingest.
"""

from keypool.config import Capacity, DemandRules
from keypool.session import build_session
from keypool.sources.tables import Inputs, read_inputs, read_namespace

__all__ = ["Capacity", "DemandRules", "Inputs", "build_session", "read_inputs", "read_namespace"]
