"""A two-level index mapping URLs to the locations of their captures in web archive files.

The lower level has one line per capture, sorted by SURT key (reversed host first) and stored in
independently readable gzip blocks. The upper level is a sparse index of each block's first and last
key. A lookup finds the matching blocks by binary search and reads only their byte ranges.

Each task writes one key range to a file, with the block index as a footer. Only the file manifest,
one row per task, is ever collected to the driver.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.batches import map_batches
from waybill.llm.gzip_members import MemberReader, MemberWriter, MemberLocation
from waybill.sources.folders import make_folder

LINES_PER_BLOCK = 1024

# A sparse index entry: a key range and the location of its data in the next level down.
_ENTRY_COLUMNS = ("first_key", "last_key", *MemberLocation._fields)
_ENTRY_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_SCHEME_AND_USER = r"(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
_URL_PARTS = rf"^{_SCHEME_AND_USER}(\[[^\]]*+\]|[^/?#:]*+)([^?#]*+)\??([^#]*+)"


def to_surt_key(url: Column) -> Column:
    """The sort key of a URL, such as ``org,example,blog)/a?x=1&y=2``. A null URL counts as empty.

    Case, scheme, user, ``www``, usual ports, fragment and the order of parameters don't count. The
    pages of a host, and the hosts of a domain, have neighbouring keys.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, path, query = (
        F.regexp_extract(normalized, _URL_PARTS, group) for group in (1, 2, 3)
    )
    labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.\z", ""), r"\.")
    path = F.regexp_replace(path, r"^:(?:80|443)(?=/|\z)", "")
    sorted_query = F.concat(
        F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")
    )
    return F.concat(
        F.array_join(F.reverse(labels), ","),
        F.lit(")"),
        F.regexp_replace(path, r"^(:[0-9]++|)\z", "$1/"),
        F.regexp_replace(sorted_query, r"^\?\z", ""),
    )


def write_index(
    entries: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of ``key`` and ``entry`` (single-line JSON) rows to a new folder.

    Rows are range-partitioned on both columns, so a skewed host or URL is spread across tasks.
    """
    make_folder(entries.sparkSession, folder)
    lines = entries.select(F.concat_ws(" ", "key", "entry").alias("line")).orderBy(
        "line"
    )
    files = map_batches(
        lines, partial(_write_blocks, folder, lines_per_block), _ENTRY_SCHEMA
    )
    files.write.parquet(f"{folder}/files")


def look_up(ranges: DataFrame, folder: str) -> DataFrame:
    """Return ``key`` and ``entry`` for the captures in each distinct ``[low, high]`` key range.

    Blocks are located and read in separate stages, so even one large range is read in parallel.
    """
    spark = ranges.sparkSession
    manifest = spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/files")
    files = spark.sparkContext.broadcast(sorted(map(tuple, manifest.collect())))
    distinct_ranges = ranges.select("low", "high").distinct().orderBy("low", "high")
    schema = "file string, offset long, length long, ranges array<array<string>>"
    blocks = map_batches(distinct_ranges, partial(_find_blocks, folder, files), schema)
    repartitioned = blocks.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_blocks = repartitioned.sortWithinPartitions("file", "offset")
    return map_batches(
        sorted_blocks, partial(_read_blocks, folder), "key string, entry string"
    )


def _write_blocks(
    folder: str, lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, list]]:
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    writer, block_index = None, []
    for block in batched(lines, lines_per_block):
        writer = writer or MemberWriter(folder, ".cdxj.gz")
        location = writer.add("".join(f"{line}\n" for line in block).encode())
        block_index.append((_extract_key(block[0]), _extract_key(block[-1]), *location))
    if writer:
        location = writer.add(json.dumps(block_index).encode())
        entry = block_index[0][0], block_index[-1][1], writer.finish(), *location
        yield {name: [value] for name, value in zip(_ENTRY_COLUMNS, entry)}


def _find_blocks(
    folder: str, files: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, list]]:
    reader = MemberReader(folder)
    read_block_index = lru_cache(maxsize=2)(
        lambda location: json.loads(reader.read(location))
    )
    for batch in batches:
        ranges_by_block = defaultdict(list)
        for low, high in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
            for _, _, name, *location in _find_overlapping_entries(
                files.value, low, high
            ):
                for _, _, *block in _find_overlapping_entries(
                    read_block_index(MemberLocation(name, *location)), low, high
                ):
                    ranges_by_block[MemberLocation(name, *block)].append([low, high])
        if ranges_by_block:
            yield dict(
                zip(MemberLocation._fields, map(list, zip(*ranges_by_block))),
                ranges=list(ranges_by_block.values()),
            )


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict[str, list]]:
    reader = MemberReader(folder)
    for batch in batches:
        for *location, ranges in zip(*batch.columns):
            block = reader.read(MemberLocation(*(value.as_py() for value in location)))
            lines = [line.split(" ", 1) for line in block.decode().split("\n")[:-1]]
            keys = [key for key, _ in lines]
            matches = [
                line
                for low, high in ranges.as_py()
                for line in lines[bisect_left(keys, low) : bisect_right(keys, high)]
            ]
            yield {
                "key": [key for key, _ in matches],
                "entry": [entry for _, entry in matches],
            }


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Return entries overlapping ``[low, high]`` from sorted ``(first_key, last_key, ...)`` rows."""
    start = bisect_left(entries, low, key=itemgetter(1))
    return entries[start : bisect_right(entries, high, key=itemgetter(0))]


def _extract_key(line: str) -> str:
    return line.partition(" ")[0]
