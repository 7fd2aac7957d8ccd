import gzip
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, collect_sorted_values
from tests.test_lost_executors import simulate_shuffle_file_loss
from waybill.errors import CheckFailed, DefinitionError
from waybill.llm.capture_index import to_surt_key
from waybill.llm.warc import WebArchive
from waybill.llm.warc_records import Record
from waybill.session import scoped_settings

NOW = datetime(2024, 6, 1, 12)


def create_archive(spark, archive_dir, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = WebArchive(spark, str(archive_dir))
    archive.write(
        with_conflicting_columns(pages_df, "digest", "original", "key"),
        NOW,
        lines_per_block=4,
    )
    return archive, pages_df


def create_single_column_df(spark, name, values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


def test_surt_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://blog.example.org": "org,example,blog)/",
        "example.org:8080/a b\n": "org,example):8080/a%20b%20",
        "http://example.org:8080?a": "org,example):8080/?a",
        "//example.org/a": "org,example)/a",
        "ftp://me@example.com@example.org/a@b": "org,example)/a@b",
        "http://[::1]/?": "[::1])/",
        None: ")/",
    }
    result_df = create_single_column_df(spark, "url", expected_keys).select(
        "url", to_surt_key(F.col("url"))
    )
    assert dict(result_df.collect()) == expected_keys


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_archive_round_trips_pages_and_deduplicates_large_payloads(
    spark, tmp_path, broadcast_limit
):
    # Synthetic payloads, including one that mimics a WARC record boundary.
    payloads = [
        None,
        "",
        "é" * 49 + "a",
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 20,
        generate_text(1, 300_000),
    ]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: x",
        "http://hot.example/",
        "é.example",
    ]
    rows = [(100 - n, urls[n % 5], payloads[n % 6]) for n in range(18)]
    rows += [
        (200 + n, f"http://hot.example/#{n}", generate_text(n % 20, 30))
        for n in range(40)
    ]
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with scoped_settings(spark, settings):
        archive, pages_df = create_archive(spark, tmp_path / "an archive", rows)
        result_df = archive.read(archive.captures_of(pages_df)).drop("url")
        actual = collect_sorted_rows(result_df)
        simulate_shuffle_file_loss(spark)
        assert collect_sorted_rows(result_df) == actual

    expected = []
    for page_id, _, html in sorted(rows):
        original_id = min(
            other_id for other_id, _, other_html in rows if other_html == html
        )
        is_revisit = len((html or "").encode()) >= 100 and original_id != page_id
        record_fields = ("revisit", original_id) if is_revisit else ("response", None)
        expected.append((page_id, *record_fields, html or ""))
    assert actual == expected

    warc_bytes = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*/records/*.warc.gz")
    )
    assert warc_bytes.count(payloads[-1].encode()) == 1
    assert len(re.findall(rb"\r\nWARC-Type: ", warc_bytes)) == len(rows)
    record_ids, referenced_ids = (
        set(re.findall(suffix + rb": (<.*>)", warc_bytes))
        for suffix in (b"-ID", b"Refers-To")
    )
    assert len(record_ids) == len(rows) and referenced_ids < record_ids


def test_lookup_reads_only_required_index_blocks(spark, tmp_path):
    hosts = ["a.example", "b.example", "sub.b.example", "bb.example"]
    rows = [(n, f"http://{hosts[n % 4]}/{n}", f"page {n}") for n in range(48)]
    archive, _ = create_archive(spark, tmp_path, rows)
    # Deliberately corrupt the first index block, which holds entries for a.example.
    with next(tmp_path.glob("index/*.cdxj.gz")).open("r+b") as index_file:
        index_file.write(bytes(40))

    lookup_urls = [
        "https://www.B.example/5#x",
        "http://b.example/5",
        "http://b.example/6",
        "z.test",
    ]
    result_df = archive.read(
        archive.captures_of(create_single_column_df(spark, "url", lookup_urls))
    )
    assert collect_sorted_rows(result_df, "url", "html") == [
        ("http://b.example/5", "page 5")
    ]
    domain_captures_df = archive.captures_in(
        create_single_column_df(spark, "domain", ["b.example"])
    )
    assert collect_sorted_values(domain_captures_df, "page_id") == [
        n for n in range(48) if n % 4 in (1, 2)
    ]
    with pytest.raises(Exception, match="BadGzipFile"):
        archive.captures_of(
            create_single_column_df(spark, "url", ["http://a.example/0"])
        ).collect()


def test_archive_handles_null_ids_and_duplicate_rows(spark, tmp_path):
    rows = [
        (page_id, "http://a.example", generate_text(1, 30))
        for page_id in (None, 1, 1, 2, 2)
    ]
    archive, pages_df = create_archive(spark, tmp_path, rows)
    actual = collect_sorted_rows(
        archive.read(archive.captures_of(pages_df)), "page_id", "refers_to"
    )
    assert actual == [(None, 1), (1, None), (1, None), (2, 1), (2, 1)]


def test_empty_archive_returns_no_captures_and_rejects_overwrite(spark, tmp_path):
    archive, pages_df = create_archive(spark, tmp_path, [])
    assert (
        archive.read(
            archive.captures_of(create_single_column_df(spark, "url", ["a.example"]))
        ).count()
        == 0
    )
    with pytest.raises(DefinitionError):
        archive.write(pages_df, NOW)


def test_detects_corrupt_records():
    record = Record({"WARC-Record-ID": "<urn:test>"}, b"HTTP/1.1 200 OK\r\n\r\nbody")
    assert Record.from_bytes(record.to_bytes()) == record
    with pytest.raises(CheckFailed):
        Record.from_bytes(record.to_bytes()[:-5])
    with pytest.raises(CheckFailed):
        record.payload("sha256:00")
