"""Archives and conversations that other programs have written; all of them are made up for these tests."""

import gzip
import json
import os

import pytest

from retainlab.llm import chat, store, web_archive


def record(kind, record_id, block, version="WARC/1.0", **headers):
    lines = [version, f"WARC-Type: {kind}", f"WARC-Record-ID:{record_id}", *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
    return ("\r\n".join([*lines, f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive():
    plain, chunked = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello", b"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\n\r\n3\r\nabc\r\n0\r\n\r\n"
    return [record("warcinfo", "<urn:uuid:0>", b"software: other"),
            record("response", "<urn:uuid:1>", plain, WARC_Target_URI="http://a.example/"),
            record("request", "<urn:uuid:2>", b"GET / HTTP/1.1\r\n\r\n"),
            record("response", "<urn:uuid:3>", chunked, "WARC/1.1", WARC_Target_URI="<http://b.example/>"),
            record("revisit", "<urn:uuid:4>", b"HTTP/1.1 200 OK\r\n\r\n", WARC_Refers_To="<urn:uuid:1>", WARC_Target_URI="http://c.example/"),
            record("response", "<urn:uuid:5>", plain[:41], WARC_Target_URI="http://d.example/", WARC_Segment_Number=1),
            record("continuation", "<urn:uuid:6>", plain[41:], WARC_Segment_Origin_ID="<urn:uuid:5>", WARC_Segment_Number=2,
                   WARC_Segment_Total_Length=len(plain))]


@pytest.mark.parametrize("members", [True, False])
def test_archives_with_one_or_many_gzip_members(spark, archive, members):
    path = store.new_path(spark, "outside").removeprefix("file:")
    os.makedirs(path)
    with open(f"{path}/pages.warc.gz", "wb") as f:
        f.write(b"".join(map(gzip.compress, archive)) if members else gzip.compress(b"".join(archive)))
    rows = {r.record_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert {k: (r.url, r.payload and bytes(r.payload), r.record_type) for k, r in rows.items()} == {
        "<urn:uuid:1>": ("http://a.example/", b"hello", "response"), "<urn:uuid:3>": ("http://b.example/", b"abc", "response"),
        "<urn:uuid:4>": ("http://c.example/", None, "revisit"), "<urn:uuid:5>": ("http://d.example/", b"hello", "response")}
    assert all(r.page_id is None and r.refers_to is None for r in rows.values())


def test_no_pages_give_no_rows(spark):
    path = store.new_path(spark, "no-pages")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string, size int, digest string"), path, "2024-01-01T00:00:00Z")
    assert web_archive.read_archives(spark, path).count() == 0


def test_unreadable_conversations_stay_with_an_error(spark):
    records = [{"system": "s", "instruction": "q", "output": "a"}, {"messages": [{"role": "user", "content": [{"type": "text", "text": "q"}]}]},
               {"messages": [{"role": "user", "content": "q"}, {"role": "user", "content": ["q"]}]}, {"other": 1}, [1], None]
    rows = [(i, None if r is None else json.dumps(r), "clash") for i, r in enumerate(records)]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame([*rows, (9, "{broken", "clash")], "conv_id int, record string, error string")).collect()}
    assert chat.read_turns(found[0].formatted) == [("system", "s"), ("user", "q"), ("assistant", "a")] and found[0].error is None
    assert all(found[i].error and found[i].formatted is None and found[i].loss_spans == [] for i in (1, 2, 3, 4, 9))
    assert found[5].formatted == "" and found[5].error is None


def test_digests_of_no_conversations(spark):
    empty = chat.gather_turns(spark.createDataFrame([], "conv_id long, turn int, role string, text string, record string"))
    assert chat.digest_formatted(chat.format_conversations(empty)).count() == 0
