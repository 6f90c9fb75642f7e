"""gridsentry: Spark-native analytics for grid-security telemetry.

Turns captured packet records, sensor/SCADA/network logs and threat readings
into alerts, latency baselines, protocol mixes, log-correlation chains and
site status views.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions so Catalyst can prune, push down and
parallelise it; the ``plans`` package wires operators to tables and the
``streaming`` package keeps the same views current with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
