import base64
import hashlib

from salesmart.llm import warc


def test_pages_come_back_as_written(spark):
    pages = [(i, f"http://a.example/{i}", f"<p>{'é' * i}\r\n\r\n{i % 7}</p>" if i % 5 else "same") for i in range(60)]
    pages += [(70, None, None), (71, "http://a b", ""), (72, "u", "x" * 3_000_000)]
    table = spark.createDataFrame([(i, u, h, 3) for i, u, h in pages], "page_id long, url string, html string, offset int").repartition(4)
    index = warc.index(spark, warc.write(table))
    rows = {r.page_id: r for r in warc.read(index, most=5000).collect()}
    assert len(rows) == len(pages)
    keeper = {h or "": i for i, _, h in pages}
    for i, _, html in pages:
        payload, r = (html or "").encode(), rows[i]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        last = keeper[html or ""]
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert r.payload == (payload if i == last else None)
    one = warc.read(index.where("page_id = 13")).collect()
    assert len(one) == 1 and one[0].payload.decode() == pages[13][2]


def test_short_pages_and_no_pages(spark):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    index = warc.index(spark, warc.write(table, least_bytes=3))
    assert [r.record_type for r in index.collect()] == ["response"] * 2
    assert warc.read(warc.index(spark, warc.write(table.limit(0)))).count() == 0
