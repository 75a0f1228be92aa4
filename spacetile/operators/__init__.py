"""DataFrame-to-DataFrame operators: cube statistics, searches, tiling, layouts and joins."""
