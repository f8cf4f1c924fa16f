"""Streaming aggregates with checkpointed state: infection sums and diagnosis position counts.

Both run as Structured Streaming aggregations; Spark's state store holds the
running groups and the checkpoint makes a restart resume without loss or
double counting.  Each micro-batch writes the complete (small) aggregate to a
result folder, overwriting the previous one, which is idempotent when a batch
is replayed.

Every micro-batch commits every partition of the state, however little arrived,
so the state has its own, small number of partitions instead of the one that
shuffles have.  It lies in RocksDB, on local disk rather than on the JVM heap,
and a commit stores only what the micro-batch changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions.columns import guarded_ratio, ratio_display, recode_exact, rolling_year
from carelake.plans.infections import DEFAULT as HAI_DEFAULT
from carelake.plans.infections import InfectionConfig, exact_sum
from carelake.session import session_settings

# Flags that count as present on admission in the streaming position counts.
POA_FLAGS = ("Y", "1", "E")
# Partitions of a stream's state.  A checkpoint keeps the number that it began with.
STATE_PARTITIONS = 12
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def hai_sums_stream(hai: DataFrame, cfg: InfectionConfig = HAI_DEFAULT) -> DataFrame:
    """Running observed and expected sums per facility, measure and rolling year."""
    ry = rolling_year("year", "quarter_number", cfg.last_year, cfg.last_quarter, cfg.years)
    rows = hai.where(F.col("facility_id").isNotNull() & F.col("measure").isNotNull()).withColumn("rolling_year", ry)
    return rows.where(F.col("rolling_year").isNotNull()).groupBy("facility_id", "measure", "rolling_year").agg(
        exact_sum("observed_c").alias("observed_c"), exact_sum("expected_c").alias("expected_c")
    )


def hai_ratios(sums: DataFrame, cfg: InfectionConfig = HAI_DEFAULT) -> DataFrame:
    """Final form of the running sums: codes, zero for all-null sums and the guarded ratio."""
    obs = F.coalesce(F.col("observed_c"), F.lit(0.0))
    exp = F.coalesce(F.col("expected_c"), F.lit(0.0))
    sir = guarded_ratio(obs, exp, cfg.expected_floor)
    return sums.select(
        F.col("facility_id").alias("medicare_id"),
        F.concat(F.lit(cfg.code_prefix), recode_exact("measure", cfg.measure_relabels)).alias("metric_code"),
        "rolling_year",
        obs.alias("observed_c"),
        exp.alias("expected_c"),
        sir.alias("sir"),
        ratio_display(sir).alias("sir_display"),
    )


def dx_position_stream(diagnoses: DataFrame) -> DataFrame:
    """Distinct diagnosis lines counted per (PROVNUM, sequence); an exact repeat counts once."""
    distinct = diagnoses.dropDuplicates(["PROVNUM", "PCN", "DXSQN", "DX", "DXPOA"])
    return distinct.groupBy("PROVNUM", F.col("DXSQN").try_cast("int").alias("sequence")).agg(
        F.count(F.lit(1)).alias("diagnoses"),
        F.count_if(F.col("DXPOA").isin(list(POA_FLAGS))).cast("long").alias("present_on_admission"),
    )


def start_complete_aggregate(agg: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
                             state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, rewriting ``result_path`` each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with session_settings(agg.sparkSession, STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(state_partitions)}):
        return writer.start()


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path)
