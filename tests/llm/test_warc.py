"""Archives give back what was written, and damage is noticed."""

import base64
import hashlib
import io

import pytest

from starsight.llm import warc

# Made-up pages: equal payloads, an empty one, a null one and a null url.
PAGES = [(5, "http://a.example/", "<p>same</p>"), (2, "http://b.example/", "<p>same</p>"),
         (9, None, "<p>same</p>"), (3, "http://c.example/\r\nX: y", "é" * 200_000),
         (4, "http://d.example/", None), (1, "http://e.example/", "")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, 0) for p in PAGES],
                                 "page_id bigint, url string, html string, payload int")


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, pages, tmp_path, least):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoint"))
    folder = str(tmp_path / "archives")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(
        pages, folder, min_revisit_bytes=least), folder).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "").encode() == data)
        row, revisit = found[page_id], first != page_id and len(data) >= least
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            ("revisit", first) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)


def test_empty_table(spark, pages, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoint"))
    folder = str(tmp_path / "archives")
    assert warc.read_archives(warc.write_archives(pages.where("false"), folder),
                              folder).count() == 0


def test_damage_is_noticed():
    data = b"".join(warc.encode_record(i, "http://a.example/", b"text %d" % i, None)
                    for i in range(3))
    assert len(list(warc.read_records(io.BytesIO(data)))) == 3
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(data[:-30])))
    wrong = warc.encode_record(1, "", b"payload", None)
    plain = warc.zlib.decompress(wrong, 31).replace(b"payload", b"Payload")
    packer = warc.zlib.compressobj(wbits=31)
    with pytest.raises(warc.DamagedArchive):
        list(warc.read_records(io.BytesIO(packer.compress(plain) + packer.flush())))
