"""Write web pages to WARC files with payload deduplication, and read them back by URL.

Tasks read and write the files directly through Arrow, so the location must be shared storage
accessible to both Arrow and Spark. The index only references files from successful tasks, so
orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import lru_cache, partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.errors import DefinitionError
from waybill.llm.batches import (
    SLICE_SIZE,
    column,
    map_batches,
    iter_slices,
    to_valid_utf8,
)
from waybill.llm.capture_index import LINES_PER_BLOCK, look_up, to_surt_key, write_index
from waybill.llm.gzip_members import (
    TARGET_FILE_BYTES,
    MemberReader,
    MemberWriter,
    MemberLocation,
)
from waybill.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    escape_field_value,
    build_http_headers,
)
from waybill.operators.joins import join_lookup
from waybill.sources.folders import ScratchDir, qualify_path, exists, make_folder

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 100_000

_MAX_UNICODE_CHAR = "\U0010ffff"
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_CAPTURE_SCHEMA = f"page_id long, url string, record_type string, digest string, place {_LOCATION_TYPE}"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, html string"
)


class WebArchive:
    """A directory with WARC files in ``records`` and their capture index in ``index``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._records = f"{qualify_path(spark, location)}/records"
        self._index = f"{qualify_path(spark, location)}/index"

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        id_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write a new archive with one record per row, dated ``captured_at`` (assumed to be UTC).

        Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the row with the lowest integer
        ID becomes a response record and the rest become revisit records that refer to it. Null IDs
        sort last, and rows that tie for first on ID and URL are all responses. Null HTML is stored
        as an empty payload. A null URL is stored as ``about:blank`` and indexed under the empty URL.
        """
        if exists(self._spark, self._index):
            raise DefinitionError(f"there is an archive at {self._index} already")
        make_folder(self._spark, self._records)
        payloads_df = pages.select(
            column(id_col).cast("long").alias("page_id"),
            to_valid_utf8(url_col).alias("url"),
            to_valid_utf8(html_col).cast("binary").alias("payload"),
        ).withColumn("digest", F.sha2("payload", 256))
        write_files = partial(
            _write_warc_files, self._records, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
        )
        with ScratchDir(self._spark) as scratch:
            captures_df = scratch.pin(
                map_batches(
                    _with_originals(payloads_df, scratch), write_files, _CAPTURE_SCHEMA
                )
            )
            entries_df = scratch.pin(_build_index_entries(captures_df, scratch))
            write_index(entries_df, self._index, lines_per_block)

    def captures_of(self, urls: DataFrame, url_col: str = "url") -> DataFrame:
        """Return each index entry that matches the SURT key of any given URL, exactly once."""
        surt_key = to_surt_key(to_valid_utf8(url_col))
        return self._captures(
            urls.select(surt_key.alias("low")).withColumn("high", F.col("low"))
        )

    def captures_in(self, domains: DataFrame, domain_col: str = "domain") -> DataFrame:
        """Return the index entries for each distinct domain, including its subdomains."""
        host = F.substring_index(to_surt_key(to_valid_utf8(domain_col)), ")", 1)
        prefixes = F.array(F.concat(host, F.lit(")")), F.concat(host, F.lit(",")))
        ranges_df = domains.select(F.explode(prefixes).alias("low"))
        return self._captures(
            ranges_df.withColumn("high", F.concat("low", F.lit(_MAX_UNICODE_CHAR)))
        )

    def read(self, captures: DataFrame) -> DataFrame:
        """Read ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html`` for each capture.

        For a revisit, ``refers_to`` and ``html`` hold the original response's ID and payload.
        Reading fails if a payload does not match the record's digest.
        """
        locations_df = captures.select("place", "original").sortWithinPartitions(
            "place"
        )
        return map_batches(
            locations_df, partial(_read_pages, self._records), _PAGE_SCHEMA
        )

    def _captures(self, key_ranges: DataFrame) -> DataFrame:
        entry = F.from_json("entry", f"{_CAPTURE_SCHEMA}, original {_LOCATION_TYPE}")
        return look_up(key_ranges, self._index).select("key", F.inline(F.array(entry)))


def _with_originals(df: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Add ``original``, the ID and URL of the row a revisit refers to, or null for a response."""
    sort_key = F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals_df = (
        df.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = join_lookup(df, originals_df, ["digest"], "left", scratch.pin)
    return joined_df.withColumn(
        "original", F.when(F.col("original") != sort_key, F.col("original"))
    )


def _build_index_entries(captures: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Build index entries. Revisits include their response's location to avoid a second lookup."""
    is_revisit = F.col("record_type") == "revisit"
    originals_df = (
        captures.groupBy("digest")
        .agg(
            F.min(F.when(~is_revisit, F.col("place"))).alias("original"),
            F.bool_or(is_revisit),
        )
        .toDF("digest", "original", "is_revisited")
        .filter("is_revisited")
    )
    joined_df = join_lookup(captures, originals_df, ["digest"], "left", scratch.pin)
    entry = F.struct(
        *captures.columns, F.when(is_revisit, F.col("original")).alias("original")
    )
    return joined_df.select(
        to_surt_key(F.col("url")).alias("key"), F.to_json(entry).alias("entry")
    )


def _write_warc_files(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    for first_page in pages:
        writer = MemberWriter(folder, ".warc.gz")
        captures = []
        for page in chain([first_page], islice(pages, RECORDS_PER_FILE - 1)):
            record = _build_record(page, date)
            location = writer.add(record.to_bytes())
            record_type = record.fields["WARC-Type"]
            captures.append(
                (page["page_id"], page["url"], record_type, page["digest"], location)
            )
            if writer.size >= TARGET_FILE_BYTES:
                break
        file_name = writer.finish()
        columns = dict(
            zip(("page_id", "url", "record_type", "digest", "place"), zip(*captures))
        )
        yield columns | {
            "place": [(file_name, *location) for location in columns["place"]]
        }


def _build_record(page: dict, date: str) -> Record:
    def make_record_id(row: dict) -> str:
        name = json.dumps([row["page_id"], row["url"], page["digest"], date])
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    http_headers = build_http_headers(len(page["payload"]))
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_field_value(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = str(page["page_id"])
    if not original:
        return Record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": escape_field_value(original["url"])
        or "about:blank",
        "WARC-Refers-To-Date": date,
    }
    return Record(fields | revisit_fields, http_headers)


def _read_pages(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    record_reader = MemberReader(folder)
    response_reader = MemberReader(folder)
    read_response = lru_cache(maxsize=16)(
        lambda location: Record.from_bytes(response_reader.read(location))
    )

    def read_page(capture: dict) -> tuple:
        record = Record.from_bytes(
            record_reader.read(MemberLocation(**capture["place"]))
        )
        response = capture["original"] and read_response(
            MemberLocation(**capture["original"])
        )
        payload = (response or record).payload(record.fields["WARC-Payload-Digest"])
        url = record.fields["WARC-Target-URI"]
        record_type = record.fields["WARC-Type"]
        return (
            _get_page_id(record),
            url,
            record_type,
            response and _get_page_id(response),
            payload,
        )

    pages = (read_page(capture) for batch in batches for capture in batch.to_pylist())
    for first_page in pages:
        buffer = [first_page]
        buffer_size = len(first_page[-1])
        while buffer_size < SLICE_SIZE and (next_page := next(pages, None)):
            buffer.append(next_page)
            buffer_size += len(next_page[-1]) + len(next_page[1])
        yield dict(
            zip(("page_id", "url", "record_type", "refers_to", "html"), zip(*buffer))
        )


def _get_page_id(record: Record) -> int | None:
    return int(record.fields["Page-ID"]) if "Page-ID" in record.fields else None
