import gzip
import json
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from flowsift.llm import warc, warc_records
from tests.llm.corpus import collect_column, make_documents, table

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (i, f"https://s{i % 7}.example.org/{i}", f"<p>page é {i % 50}</p>")
        for i in range(80)
    ),
    *((i, "http://hot.example.com/", f"<p>visit {i}</p>") for i in range(80, 120)),
    (120, None, None),
    (121, "", ""),
    (122, "http://example.com/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (123, "no url", "long " * 400_000),
    (124, "http://bücher.test/100% é+%FF?ü=1&a=%zz", "<p>escaped</p>"),
    (125, "http://s3.example.org.test/", "<p>escaped</p>"),
    (126, "http://example-shop.org/", "\r\n\r\nWARC/1.1\r\n\r\n"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    warc.write_archive(table(spark, PAGES, SCHEMA), str(archive_dir), block_entries=8)
    return archive_dir


def test_every_page_round_trips_as_response_or_revisit(spark, archive):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        length_and_digest = (len(payload), b32encode(sha1(payload).digest()).decode())
        if (original_id := first_id_by_payload.setdefault(payload, page_id)) == page_id:
            expected.append((page_id, "response", None, *length_and_digest, payload))
        else:
            expected.append((page_id, "revisit", original_id, *length_and_digest, None))
    records_df = warc.fetch_records(table(spark, PAGES, SCHEMA), str(archive)).drop(
        "url", "refers_to_url"
    )
    assert sorted(map(tuple, records_df.collect())) == expected


def test_url_lookup_finds_all_captures_across_blocks(spark, archive):
    urls = [
        "HTTPS://www.hot.example.com:443#top",
        "http://s3.example.org/10",
        "http://never.test/",
    ]
    records_df = warc.fetch_records(
        make_documents(spark, urls * 2), str(archive), url_col="text"
    )
    assert collect_column(records_df, "page_id", "page_id") == [10, *range(80, 120)]


@pytest.mark.parametrize(
    ("scope", "urls", "expected"),
    [
        (
            "host",
            ["http://s3.example.org/x", "http://example.com"],
            [*range(3, 80, 7), 122],
        ),
        ("domain", ["http://example.org", "http://s3.example.org"], list(range(80))),
        ("domain", ["http://www.example.com/x"], [*range(80, 120), 122]),
    ],
)
def test_lookup_supports_host_and_domain_scopes(spark, archive, scope, urls, expected):
    lookup_args = (make_documents(spark, urls), str(archive), "text", scope)
    assert (
        collect_column(warc.fetch_records(*lookup_args), "page_id", "page_id")
        == expected
    )
    assert warc.find_captures(*lookup_args).count() == len(expected)


def test_revisits_resolve_payloads_from_unrequested_responses(spark, archive):
    requested_pages = [
        page for page in PAGES if page[0] in (3, 60, 79, 120, 121, 125, 126)
    ]
    records_df = warc.fetch_records(table(spark, requested_pages, SCHEMA), str(archive))
    resolved_df = warc.resolve_revisits(records_df, str(archive))
    assert resolved_df.columns == records_df.columns
    assert collect_column(resolved_df, "payload", "page_id") == [
        (html or "").encode() for *_, html in requested_pages
    ]


def test_files_are_valid_warc_and_block_index_is_sparse_and_sorted(archive):
    n_records = 0
    for path in archive.glob("*.warc.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            header, _, data = data.partition(b"\r\n\r\n")
            length = int(header.rpartition(b"Content-Length: ")[2])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and data[length : length + 4] == b"\r\n\r\n"
            )
            data = data[length + 4 :]
            n_records = n_records + 1
    assert n_records == len(PAGES)

    block_indexes = [json.loads(path.read_text()) for path in archive.glob("*.idx")]
    assert sum(map(len, block_indexes)) <= len(PAGES) / 8 + len(block_indexes)
    for block_index in block_indexes:
        keys = [block[bound] for block in block_index for bound in ("first", "last")]
        assert keys == sorted(keys)


def test_url_key_reverses_host_labels(spark):
    expected_keys = {
        "http://www.A.example.org/P?y=2&x=1#f": "org,example,a)/P?x=1&y=2",
        "https://user@example.org:8443": "org,example:8443)/",
        "http://example.org/caf%C3%A9+100%": "org,example)/café+100%",
        "no url": ")no url",
    }
    keyed_df = make_documents(spark, expected_keys).withColumn(
        "key", warc.url_key(F.col("text"))
    )
    assert collect_column(keyed_df, "key") == list(expected_keys.values())


def test_small_payloads_null_ids_and_duplicate_rows_are_written_as_responses(
    spark, tmp_path
):
    rows = [(i, "u", "ab") for i in (1, 2)] + [(i, "u", "abc") for i in (3, 3, None, 4)]
    pages_df = table(spark, rows, SCHEMA)
    warc.write_archive(pages_df, str(tmp_path), min_revisit_bytes=3)
    records = warc.fetch_records(pages_df, str(tmp_path)).collect()
    assert len(records) == len(rows)
    assert [
        (r.page_id, r.refers_to) for r in records if r.record_type == "revisit"
    ] == [(4, 3)]
    with pytest.raises(FileExistsError):
        warc.write_archive(pages_df, str(tmp_path))


def test_parse_record_rejects_corrupted_payload():
    page = {"page_id": 1, "url": "u", "payload": b"intact", "original": None}
    record = gzip.decompress(
        warc_records.serialize_record(page, "2020-01-01T00:00:00Z", 1)
    )
    # Simulate corruption by altering the serialized payload.
    with pytest.raises(ValueError, match="damaged"):
        warc_records.parse_record(gzip.compress(record.replace(b"intact", b"broken")))
