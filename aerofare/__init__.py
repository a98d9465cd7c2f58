"""Fare regression on Spark.

The package turns raw priced-itinerary rows into a model table, trains and tunes
random-forest and gradient-boosted tree regressors of the total fare, and keeps
the surrounding data work (quality reports, the fare-update feed, incremental and
streaming loads) as Spark DataFrame jobs.

Layout:

* ``sources``    -- table, CSV and file-stream readers and writers
* ``functions``  -- Column expressions: lenient dates, durations, salted hashes
* ``operators``  -- DataFrame-in, DataFrame-out building blocks
* ``plans``      -- end-to-end jobs that take a session and a folder of tables
* ``streaming``  -- Structured Streaming jobs with restart-safe sinks
"""

__all__ = ["columns", "workspace"]
