"""The web archive gives back exactly what was stored."""

from hashlib import sha1

from feedlens.llm import archive


def test_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a", big), (9, "http://b\r\nX: y", big), (4, None, big), (2, "http://c", "x"), (3, "http://d", "x"), (5, "", None), (6, "http://e", "")]
    folder = f"{tmp_path}/archive"
    archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r.page_id: r for r in archive.read_pages(spark, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert found[page_id].payload_bytes == len(payload)
        assert found[page_id].payload_digest == sha1(payload).hexdigest()
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 9, 4: 9}
    assert spark.read.parquet(f"{folder}/payloads").count() == 3


def test_repeated_rows_null_ids_and_no_rows(spark, tmp_path):
    schema = "page_id long, url string, html string"
    twice = spark.createDataFrame([(1, "u", "x" * 2000)] * 2 + [(None, "u", "y")], schema)
    archive.write_archive(twice, f"{tmp_path}/twice")
    assert sorted((r.page_id or 0, r.record_type) for r in archive.read_pages(spark, f"{tmp_path}/twice").collect()) == [
        (0, "response"), (1, "response"), (1, "response")]
    archive.write_archive(spark.createDataFrame([], schema), f"{tmp_path}/none")
    assert archive.read_pages(spark, f"{tmp_path}/none").count() == 0


def test_a_page_without_id_revisits_an_equal_one(spark, tmp_path):
    """Made-up pages."""
    pages = spark.createDataFrame([(7, "u", "x" * 2000), (None, "v", "x" * 2000), (None, "w", "y" * 2000)], "page_id long, url string, html string")
    archive.write_archive(pages, f"{tmp_path}/a")
    found = sorted((r.payload_bytes, r.record_type, r.refers_to or 0) for r in archive.read_pages(spark, f"{tmp_path}/a").collect())
    assert found == [(2000, "response", 0), (2000, "response", 0), (2000, "revisit", 7)]
