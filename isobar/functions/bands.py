"""Labelling a numeric column by half-open bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(col: Column | str, edges: Sequence[float], labels: Sequence[str], null_label: str | None = "__last__") -> Column:
    """Label ``col`` by the half-open bands ``(-inf, e0), [e0, e1), ...``.

    ``labels`` has one more entry than ``edges``; the last label also takes every value
    no edge catches: values at or above the last edge, NaN (Spark orders NaN above all
    numbers) and, by default, NULL. Pass ``null_label`` to label NULL differently.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs exactly one more label than edges")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for edge, label in zip(edges, labels):
        cond = c < F.lit(float(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if null_label != "__last__":
        expr = F.when(c.isNull(), F.lit(null_label)).otherwise(expr.otherwise(F.lit(labels[-1])))
        return expr
    return expr.otherwise(F.lit(labels[-1]))


def temperature_band(col: Column | str = "temperatura_c") -> Column:
    """The weather preset's temperature label (``categoria_temperatura``)."""
    from isobar.weather import BAND_EDGES, BAND_LABELS

    return band(col, BAND_EDGES, BAND_LABELS)
