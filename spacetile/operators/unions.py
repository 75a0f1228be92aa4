"""Unions of boxes, cut into boxes that do not overlap.

What lies in several boxes of one area counts once for it. With the area cut into
boxes without common points, the numbers of their points can simply be added up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BOX = ("xmin", "ymin", "xmax", "ymax")


def apart(xmin: np.ndarray, ymin: np.ndarray, xmax: np.ndarray, ymax: np.ndarray) -> np.ndarray:
    """Closed boxes without common points, one a row, that cover what the given ones cover."""
    xend, yend = np.nextafter(xmax, np.inf), np.nextafter(ymax, np.inf)  # the first values beyond
    begun: dict[tuple[float, float], float] = {}
    found = []
    for cut in np.unique(np.concatenate([xmin, xend])).tolist():
        here = (xmin <= cut) & (cut < xend)
        spans: list[tuple[float, float]] = []
        for low, high in sorted(zip(ymin[here].tolist(), yend[here].tolist())):
            if spans and low <= spans[-1][1]:
                low, high = spans[-1][0], max(high, spans.pop()[1])
            spans.append((low, high))
        for span in begun.keys() - set(spans):
            found.append((begun.pop(span), span[0], cut, span[1]))
        for span in spans:
            begun.setdefault(span, cut)
    boxes = np.array(found, float).reshape(-1, 4)
    boxes[:, 2:] = np.nextafter(boxes[:, 2:], -np.inf)
    return boxes


def disjoint_boxes(boxes: DataFrame, key: str) -> DataFrame:
    """``key, xmin, ymin, xmax, ymax``: for each key, boxes without common points that cover what its ``boxes`` cover."""

    def cut(area: pa.Table) -> pa.Table:
        cuts = apart(*(area[c].to_numpy() for c in _BOX))
        return pa.table({key: pa.array([area[key][0].as_py()] * len(cuts), area.schema.field(key).type), **dict(zip(_BOX, map(pa.array, cuts.T.copy())))})

    rows = boxes.select(key, *_BOX)
    return rows.groupBy(key).applyInArrow(cut, rows.schema)
