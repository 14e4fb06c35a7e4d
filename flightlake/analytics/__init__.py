"""Reports on traffic, data quality, fleets, flights and locations.

``states`` may come from any layer, but time-based reports require ``snapshot_time``. NaN and
infinite values are always treated as missing. ``aircraft`` is the Silver registry, with one row per
address.
"""
