"""An air-traffic data lake on PySpark.

Snapshots of aircraft positions and an aircraft registry are loaded into Bronze (raw), refined into
Silver (typed) and joined into Gold tables. Audits, reports, streams and models build on those.
"""

__version__ = "0.1.0"
