"""Tests for the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from paysieve.llm.frames import stored_steps
from paysieve.session import temporary_settings

# Disable broadcast joins and lower the AQE skew thresholds to simulate joins on large inputs.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
}


def test_stored_steps_forces_skew_join_despite_aggregation_on_join_key(spark):
    def uses_skew_join() -> bool:
        ids = spark.range(20_000, numPartitions=4)
        lines = ids.selectExpr("if(id % 20 = 0, id, 0) AS line", "xxhash64(id) AS site")
        aggregated = lines.join(ids.toDF("line"), "line").groupBy("line").max("site")
        assert len(aggregated.collect()) == 1_000
        return "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()

    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert not uses_skew_join()
        with stored_steps(spark):
            assert uses_skew_join()
