"""Spark-native engine for comparing places to live.

Landed tables of property sales, energy certificates, police incidents, schools,
map elements, stations, journey times and noise levels are cleaned, tied to
listed areas by postcode or by distance, summarised per area, and combined into
weighted 0-100 scores, rankings and comparisons.  Every operator is a
``DataFrame -> DataFrame`` transformation built from Spark's own functions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
