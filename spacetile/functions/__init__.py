"""Column expressions shared by the operators: geometry predicates and cube binning."""

from spacetile.functions.geometry import (
    Envelope,
    covers,
    distance,
    finite,
    finite_point,
    is_finite,
    normalise_box,
    squared_distance,
)
from spacetile.functions.cells import CubeSpec, cell_columns, cell_corner, day_slot

__all__ = [
    "Envelope",
    "covers",
    "distance",
    "finite",
    "finite_point",
    "is_finite",
    "normalise_box",
    "squared_distance",
    "CubeSpec",
    "cell_columns",
    "cell_corner",
    "day_slot",
]
