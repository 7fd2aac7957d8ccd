"""Streaming ingestion of envelope files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waybill.model import ENVELOPE_SCHEMA
from waybill.sources.csv_files import read_csv_files
from waybill.sources.envelope_store import EnvelopeStore
from waybill.streaming.runner import MicroBatch, StreamConfig

# By default, Spark skips files more than a week older than the newest file it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_envelope_files(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file that appears in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.options(
        **ALL_FILES_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return (
        reader.format("binaryFile").schema(_FILE_SCHEMA).load(input_dir).select("path")
    )


def ingest_envelopes(
    files_df: DataFrame, store: EnvelopeStore, config: StreamConfig, **csv_options: str
) -> StreamingQuery:
    """Ingest each micro-batch of CSV files into ``store`` as a single idempotent write.

    Files are parsed with the envelope schema inside the batch handler because line endings may
    differ between files.
    """

    def process_batch(batch: MicroBatch) -> None:
        paths = [row.path for row in batch.rows.collect()]
        envelopes = read_csv_files(
            files_df.sparkSession, paths, ENVELOPE_SCHEMA, **csv_options
        )
        store.land(envelopes, batch.name)

    return config.start(files_df, process_batch)
