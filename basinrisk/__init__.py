"""basinrisk: debris-flow hazard scoring of burned watersheds on Apache Spark.

Rasters (burn severity, elevation, rainfall) and basin polygons are handled as
DataFrames; every stage is a Spark job so that the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
