"""The filter of keys that tells executors what is worth sending."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from courtlake.llm.membership import key_filter, passing


def test_other_keys_rarely_pass(spark):
    """With two million keys, all of them pass and hardly any others do."""
    hashed = spark.range(2_100_000).select("id", F.xxhash64("id").alias("key"))
    found = key_filter(hashed.filter("id < 2000000").select("key"))
    keys, others = (
        np.array([row.key for row in hashed.filter(wanted).select("key").collect()], dtype=np.int64)
        for wanted in ("id < 2000000 and id % 50 = 0", "id >= 2000000")
    )
    assert passing(found, keys).all()
    assert passing(found, others).mean() < 0.003


def test_row_numbers_of_other_partitions_rarely_pass(spark):
    """Row numbers hold the partition in their high bits, and begin anew in their low ones."""
    numbers = np.arange(1000) + (np.arange(8)[:, None] << 33)
    wanted = (numbers + np.arange(8)[:, None]) % 7 == 0
    found = key_filter(spark.createDataFrame([(int(n),) for n in numbers[wanted]], "id bigint"))
    assert passing(found, numbers[wanted]).all()
    assert passing(found, numbers[~wanted]).mean() < 0.003
