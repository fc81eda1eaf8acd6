"""geoweave: spatial layers as ordinary Spark DataFrames.

Points and polygons live in plain struct and array columns tagged through
column metadata, so every spatial step (projection, hexagon binning, kernel
density, point and polygon clipping) is a native Catalyst expression or a
join, and chains with ordinary filters and aggregations.
"""

__version__ = "0.1.0"
