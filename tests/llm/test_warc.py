"""Tests for WARC archive round trips and file layout, using synthetic pages."""

import base64
import hashlib
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from martwright.llm.warc import SUFFIX, read_archives, write_archives
from tests.helpers import LARGE_DATA_CONF, configured
from tests.llm.corpus import generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
HTML_TEMPLATE = f"<html><nav>{generate_text(150, 'menu')}</nav><p>%s</p></html>"
PAGES = [
    *(
        (
            n + 100,
            f"http://made-up.example/{n}",
            HTML_TEMPLATE % generate_text(30, n % 150),
        )
        for n in range(200)
    ),
    (3, None, None),
    (4, "http://made-up.example/\r\nWARC-Type: x", ""),
    *[(5, "http://made-up.example/é", "é\0\r\n\r\nWARC/1.1\r\n\r\n")] * 2,
    (None, "http://made-up.example/a", ""),
    (None, "http://made-up.example/b", "only here"),
    (6, "http://made-up.example/long", generate_text(300_000, 1)),
]


def get_expected_records(min_revisit_bytes):
    payloads = [(html or "").encode() for _, _, html in PAGES]
    for (page_id, _, _), payload in zip(PAGES, payloads):
        matching_ids = [
            p[0]
            for p, other in zip(PAGES, payloads)
            if other == payload and p[0] is not None
        ]
        original_id = (
            min(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        yield page_id, len(payload), digest, *record_fields


def read_archive_records(spark, folder):
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    return Counter(
        map(tuple, read_archives(spark, str(folder)).select(columns).collect())
    )


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "crawl [1]"
    pages_df = with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA))
    write_archives(pages_df, str(folder), archive_bytes=5000, dictionary_bytes=8000)
    return folder


def test_round_trip_stores_duplicates_as_revisits(spark, archives):
    assert read_archive_records(spark, archives) == Counter(get_expected_records(0))
    assert (
        len(list(archives.glob(f"*{SUFFIX}"))) > 4 and (archives / "_SUCCESS").exists()
    )


def test_payloads_below_min_revisit_bytes_are_stored_as_responses(spark, tmp_path):
    with configured(spark, LARGE_DATA_CONF):
        write_archives(
            spark.createDataFrame(PAGES, SCHEMA),
            str(tmp_path / "a"),
            min_revisit_bytes=1,
        )
    assert read_archive_records(spark, tmp_path / "a") == Counter(
        get_expected_records(1)
    )


def test_each_record_is_one_frame_decodable_with_header_dictionary(spark, archives):
    record_ids = set()
    bytes_with_dict = 0
    bytes_without_dict = 0
    for row in read_archives(spark, str(archives), payloads=False).collect():
        content = (archives / row.archive).read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
        frame = content[row.record_offset : row.record_offset + row.record_length]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
        record_ids.add(record.split(b"\r\n")[2])
        if row.payload_bytes < 10_000:
            bytes_with_dict += len(frame)
            bytes_without_dict += len(zstandard.compress(record))
    assert len(record_ids) == len(PAGES) and bytes_with_dict < bytes_without_dict / 2


@pytest.mark.parametrize(
    "damage", [lambda c: c[:-30], lambda c: c[:-30] + b"x" * 8 + c[-22:]]
)
def test_reading_corrupt_archive_raises(spark, archives, tmp_path, damage):
    # Deliberately corrupt the archive by truncating it or overwriting bytes.
    (tmp_path / f"a{SUFFIX}").write_bytes(
        damage(min(archives.glob(f"*{SUFFIX}")).read_bytes())
    )
    with pytest.raises(PythonException):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pages", [[], [(1, None, None)]])
def test_round_trip_with_too_few_pages_to_train_dictionary(spark, tmp_path, pages):
    write_archives(spark.createDataFrame(pages, SCHEMA), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == len(pages)


def test_writing_to_existing_directory_raises(spark, archives):
    with pytest.raises(AnalysisException):
        write_archives(spark.createDataFrame(PAGES[:1], SCHEMA), str(archives))
