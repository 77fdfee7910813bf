"""gridlens: electricity-warehouse and weather-loss analytics as Spark DataFrame jobs.

Sub-packages:

* ``functions`` -- Column helpers: UTC to London time keys, half-up rounding,
  hashed uniforms and the fixed lookups (fuels, regions, tariff letters, points).
* ``sources``   -- typed scans of the landed feed tables, choice of the latest copy
  of each window, the fact loaders and the partitioned fact sinks.
* ``operators`` -- DataFrame-to-DataFrame operators: marts, data-quality checks,
  dashboard insights, the storm and flood loss model, tail fits, resampling,
  the price and wind study, spatial helpers and manifest bookkeeping.
* ``plans``     -- runnable jobs that take ``(spark, root)``, read the tables under
  ``root`` and compose the operators; also end-to-end runs (daily refresh,
  loss model build, export).
* ``streaming`` -- the file-stream loader that keeps facts equal to a batch load.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
