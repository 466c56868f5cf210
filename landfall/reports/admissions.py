"""Approximate distinct admission counts using HyperLogLog sketches that can be stored and merged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

from landfall.functions.arrivals import admission_number
from landfall.functions.values import all_not_null

# 2^13 registers: at most 4 KiB per sketch, and a standard error of 1.15%.
SKETCH_BITS = 13

_GROUP_KEYS = ("i94port", "file_month")


def build_admission_sketches(arrivals: DataFrame) -> DataFrame:
    """Build one `sketch` per port and monthly file, so new files can be appended incrementally."""
    return (
        arrivals.where(all_not_null(["i94port", admission_number()]))
        .groupBy(*_GROUP_KEYS)
        .agg(hll_sketch_agg("admnum", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Estimate `admissions` per port and file, per port, per file and overall (null key = all)."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("admissions")
    grouped = sketches.groupingSets(
        [_GROUP_KEYS, *[[key] for key in _GROUP_KEYS]], *_GROUP_KEYS
    ).agg(estimate)
    return grouped.unionByName(sketches.agg(estimate), allowMissingColumns=True)
