"""Loaders for points, boxes, trips and raw trip lines, and writers for job outputs."""
