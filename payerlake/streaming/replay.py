"""Replay stored tables through a streaming job to rebuild its state or verify checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, pmod, rand, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from payerlake.runtime import scratch_folder
from payerlake.sources.folders import Folder
from payerlake.sources.landing import LandingZone
from payerlake.streaming.increments import drain

WAVES = 3


def _assign_wave(num_waves: int) -> Column:
    return floor(rand(seed=0) * num_waves)


class ReplaySource:
    """A file stream source that delivers all rows of a table in randomly assigned batches (waves)."""

    def __init__(self, rows: DataFrame, num_waves: int):
        spark = rows.sparkSession
        self._folder = Folder(spark, scratch_folder(spark, "inbox"))
        self._folder.create("arrived")
        staged_df = rows.withColumn("wave", _assign_wave(num_waves))
        staged_df.write.partitionBy("wave").parquet(f"{self._folder.uri}/waiting")
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(f"{self._folder.uri}/arrived")

    def release(self, wave: int) -> None:
        if self._folder.has(f"waiting/wave={wave}"):
            self._folder.move(f"waiting/wave={wave}", f"arrived/{wave}")


def replay(
    build_writer: Callable[..., DataStreamWriter],
    *tables: DataFrame,
    num_waves: int = WAVES,
) -> None:
    """Pass ``build_writer`` one stream per table and run the query, restarting from its checkpoint between waves."""
    sources = [ReplaySource(df, num_waves) for df in tables]
    writer = build_writer(*[source.stream for source in sources])
    for wave in range(num_waves):
        for source in sources:
            source.release(wave)
        drain(writer)


def replay_deliveries(
    job: DataStreamWriter,
    zone: LandingZone,
    deliveries: DataFrame,
    num_waves: int = WAVES,
) -> None:
    """Like `replay`, but deliver all archived files in waves to the landing zone that ``job`` reads from."""
    file_wave = pmod(xxhash64("file_id"), lit(num_waves))
    for wave in range(num_waves):
        zone.deliver(deliveries.filter(file_wave == wave))
        drain(job)
