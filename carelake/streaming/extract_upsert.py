"""Streaming latest-record-per-account table over arriving delivery lines.

Delivery lines arrive as a stream (any file source of ``extract_lines`` rows).
A data line can only be parsed with its file's header, and the winner per PCN
is decided by delivery order and line number, not by arrival.  Every
micro-batch adds its own folder to the tables of the state:

* ``headers``: headers of files that no earlier batch had one for;
* ``waiting``: data lines that came before their header;
* ``rows``: the last record per PCN among the lines that this batch could parse;
* ``commits``: written last; marks the batch as complete.

The winner per PCN is picked when the table is read.  Every ``MERGE_EVERY``-th
batch also takes in all rows before it, so a read never goes further back than
that.  A batch that is replayed after a failure writes the same folders again.
Spark's checkpoint records which input files each batch consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.relational import keep_last
from carelake.plans.common import read_or_empty, v
from carelake.sources.extracts import delivery_start, header_table, parse_with_headers

TARGET_COLUMNS = ("PCN", "file_name", "line_no", "layout_values")
ORDER = ("start", "file_name", "line_no")
MERGE_EVERY = 50
SCHEMAS = {
    "headers": "file_name string, header array<string>, n_fields int, field_index array<int>",
    "waiting": "line_id bigint, file_name string, line_no int, line string",
    "rows": "PCN string, file_name string, line_no int, layout_values array<string>, start string",
    "commits": "done boolean",
}


class UpsertState:
    def __init__(self, spark: SparkSession, state_dir: str, merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.merge_every = merge_every

    def _read(self, kind: str, first: int, end: int) -> DataFrame:
        """What the batches from ``first`` up to, but without, ``end`` added."""
        added = read_or_empty(self.spark, f"{self.dir}/{kind}", SCHEMAS[kind] + ", batch bigint")
        return added.where((F.col("batch") >= first) & (F.col("batch") < end)).drop("batch")

    def _write(self, df: DataFrame, kind: str, batch: int) -> DataFrame:
        path = f"{self.dir}/{kind}/batch={batch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(SCHEMAS[kind]).parquet(path)

    def _rows_before(self, end: int) -> DataFrame:
        """Rows that hold the winners of all batches before ``end``."""
        return self._read("rows", (end - 1) // self.merge_every * self.merge_every, end)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body: add one micro-batch of lines to the state."""
        # Spark starts a batch only after the one before it is complete, so all earlier folders are.
        # The lines are read from their source again for each table: cached, they would take many times the room.
        batch = batch.select("line_id", "file_name", "line_no", "line")
        known = self._read("headers", 0, batch_id)
        found = header_table(batch).select("file_name", "header", "n_fields", "field_index")
        new = self._write(found.join(known, "file_name", "left_anti"), "headers", batch_id)
        headers = known.unionByName(new)

        data = batch.where(F.col("line_no") > 1)
        self._write(data.join(headers, "file_name", "left_anti"), "waiting", batch_id)
        released = self._read("waiting", 0, batch_id).join(new, "file_name", "left_semi")

        parsed = parse_with_headers(data.unionByName(released), headers).where("fields_ok")
        rows = parsed.select(
            v("PCN").alias("PCN"), "file_name", "line_no", "layout_values", delivery_start().alias("start")
        )
        if batch_id and batch_id % self.merge_every == 0:
            rows = rows.unionByName(self._rows_before(batch_id))
        self._write(keep_last(rows, ["PCN"], ORDER), "rows", batch_id)
        self._write(self.spark.range(1).select(F.lit(True).alias("done")), "commits", batch_id)

    def result(self) -> DataFrame:
        """The latest record per PCN over all complete batches."""
        commits = read_or_empty(self.spark, f"{self.dir}/commits", SCHEMAS["commits"] + ", batch bigint")
        last = commits.agg(F.max("batch")).first()[0]
        rows = self._rows_before(0 if last is None else last + 1)
        return keep_last(rows, ["PCN"], ORDER).select(*TARGET_COLUMNS)


def start_extract_upsert(lines: DataFrame, state_dir: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the upsert over a streaming DataFrame of delivery lines."""
    state = UpsertState(lines.sparkSession, state_dir)
    writer = lines.writeStream.foreachBatch(state.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
