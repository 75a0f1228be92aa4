"""Spatial and space-time analytics on Spark DataFrames.

The package answers four families of questions over large tables:

* range and k-nearest-neighbour searches over a point set,
* point-in-box joins, planned as tile joins on uniform or density-following grids,
* stored spatial layouts that let repeated searches skip most of a table,
* Getis-Ord Gi* hot-spot analysis of trips binned into a space-time cube.

Every operator is a DataFrame-to-DataFrame function made of built-in Spark
expressions, so Catalyst can push filters into scans, prune columns and fuse
stages.  ``spacetile.plans`` wires the operators into jobs over a folder of
Parquet tables and ``spacetile.streaming`` keeps results current as records
arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
