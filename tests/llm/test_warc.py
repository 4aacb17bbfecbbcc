import pytest

from starmart.llm import warc

HTML = "<p>made-up page é</p>"
PAGES = [(1, "http://a.example/1 2", HTML), (5, "http://a.example/5", HTML), (3, None, HTML), (2, "u", None), (4, "u", ""), (7, "u", "x" * 3_000_000), (8, "u\r\nX: y", "🙂"), (8, "u\r\nX: y", "🙂"), (None, "u", HTML), (None, None, "alone")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)


def test_records_round_trip(spark, pages, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives"))
    index = warc.write_archives(pages, folder, frame_bytes=1000, bundle_bytes=2000)
    back = warc.read_archives(index).collect()
    holder = {HTML: 5, "": 4, "🙂": 8}
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first = holder.get(html or "", page_id)
        refers = None if first == page_id else str(first)
        kind = "response" if refers is None else "revisit"
        expected.append((None if page_id is None else str(page_id), len(payload), warc.digest(payload), kind, refers, payload if refers is None else None))
    found = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], None if r["payload"] is None else bytes(r["payload"])) for r in back]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {r["url"] for r in back} == {"http://a.example/1%202", "http://a.example/5", None, "u", "u%0D%0AX:%20y"}
    for row in index.collect():  # any record can be read alone
        data = warc.read_record(row)
        assert data.startswith(b"WARC/1.1\r\n") and next(warc.parse(data))[0] == row["page_id"]


def test_small_payloads_can_be_left_alone(spark, pages):
    refers = warc.with_revisits(pages, min_bytes=10).where("refers_to IS NOT NULL").collect()
    assert {r["page_id"] for r in refers} == {"1", "3", None}


def test_bundles_are_plain_zstandard(spark, pages, tmp_path_factory):
    import io

    import zstandard

    index = warc.write_archives(pages.where("page_id < 6"), str(tmp_path_factory.mktemp("plain")))
    path = index.first()["bundle"]
    with open(path, "rb") as file:
        data = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
    assert data.count(b"WARC/1.1\r\n") == index.where(index["bundle"] == path).count()


def test_no_pages(pages):
    assert warc.archive_round_trip(pages.limit(0)).count() == 0
