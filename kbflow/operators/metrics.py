"""Record counts observed while data flows, without an extra pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def counted(rows: DataFrame, metric: str = "recordCount") -> tuple[DataFrame, Observation]:
    """Pass rows through and count them as they are written.

    Read ``observation.get[metric]`` after the action that consumes the rows.
    """
    obs = Observation(metric)
    return rows.observe(obs, F.count(F.lit(1)).alias(metric)), obs
