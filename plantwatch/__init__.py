"""plantwatch: sensor telemetry analytics on Spark.

Batch and streaming DataFrame functions that decode raw sensor messages, detect
readings above per-type thresholds, grade and route alerts, compute rolling
per-sensor features, keep a time-series point store and produce exploratory
statistics.  Every operator takes and returns a ``DataFrame``; nothing collects
rows to the driver.
"""

__version__ = "0.1.0"
