"""How screening partitions its input."""

from __future__ import annotations

from paysieve.screening import frequency


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(frequency, "_ROWS_PER_TASK", 100, raising=False)
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions in (2 * parallelism, 6 * parallelism):
        df = spark.range(100 * num_partitions).selectExpr(
            "string(id div 10) AS batch_id",
            "id % 10 AS row_seq",
            "nullif(id % 2, 0) AS user_id",
        )
        frequency_df = frequency.with_user_frequency(df)
        assert frequency_df.rdd.getNumPartitions() == num_partitions
        actual = (
            frequency_df.select("user_id", frequency.USER_FREQUENCY)
            .distinct()
            .collect()
        )
        assert set(map(tuple, actual)) == {(None, 0), (1, 5)}
