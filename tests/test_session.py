"""Shuffle sizing from the size of the largest shuffle."""

from __future__ import annotations

from ledgerline.session import size_shuffles

KEYS = [
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
]


def test_partitions_follow_shuffle_size(spark):
    before = {k: spark.conf.get(k, None) for k in KEYS}
    try:
        mib = 1024 * 1024
        # 10 TiB shuffled in 128 MiB partitions.
        assert size_shuffles(spark, 10 * 1024 * 1024 * mib) == 81920
        assert spark.conf.get("spark.sql.shuffle.partitions") == "81920"
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(128 * mib)
        # A partial partition still gets its own reducer; small inputs keep the minimum.
        assert size_shuffles(spark, 300 * 128 * mib + 1) == 301
        assert size_shuffles(spark, 10 * mib) == 200
        assert size_shuffles(spark, 10 * mib, minimum=1) == 1
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
