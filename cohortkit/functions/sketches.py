"""Mergeable sketch aggregates for approximate counts over very large inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Estimated distinct non-NULL values from a mergeable HyperLogLog sketch (DataSketches).

    With ``lg_k`` 14 the relative standard error is about 0.8%; small sets are counted nearly exactly,
    and an empty set is 0. Sketches are built map-side and merged, so no set of values is shuffled.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")
