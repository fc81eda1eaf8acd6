"""Layer operators: DataFrames in, DataFrame out, usable with ``df.transform``."""
