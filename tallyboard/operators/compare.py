"""Row-by-row comparison of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The keys on which two tables, each with one row per key, disagree.

    `problem` is `missing` if only the source has the key, `extra` if only the target has it, and
    otherwise `different`, with the unequal columns listed in `differing_columns`. Null equals
    only null.
    """
    compared = sorted(set(source.columns) - {key})
    expected = F.col("_expected")
    found = F.col("_found")
    both = source.select(key, F.struct(*compared).alias("_expected")).join(
        target.select(key, F.struct(*compared).alias("_found")), key, "full"
    )
    unequal = (
        F.when(~expected[name].eqNullSafe(found[name]), name) for name in compared
    )
    one_sided = F.when(found.isNull(), "missing").when(expected.isNull(), "extra")
    return both.where(~expected.eqNullSafe(found)).select(
        key,
        F.coalesce(one_sided, F.lit("different")).alias("problem"),
        F.when(one_sided.isNull(), F.concat_ws(",", *unequal)).alias(
            "differing_columns"
        ),
    )
