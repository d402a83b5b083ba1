"""ARC conversion, source mixing and the pipeline on small inputs made up for the test."""

from __future__ import annotations

import io
import math

import pytest

from ledgerloom.llm.arc import arc_records, read_arc
from ledgerloom.llm.mixing import find_alpha, mix_entropy, mixture, repetitions
from ledgerloom.llm.warc import read_warc, write_warc_from_arc

HTTP = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"


def _arc(version, records):
    about = {1: b"1 0 org\nURL IP-address Archive-date Content-type Archive-length\n",
             2: b"2 0 org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"}[version]
    out = b"filedesc://x.arc 0.0.0.0 19970101000000 text/plain %d\n%s\n" % (len(about), about)
    for url, date, content in records:
        extra = b" 200 abc - 0 x.arc" if version == 2 else b""
        out += b"%s 1.2.3.4 %s text/html%s %d\n%s\n" % (url, date, extra, len(content), content)
    return out


@pytest.mark.parametrize("version", [1, 2])
def test_both_arc_versions_are_read_by_declared_length(version):
    tricky = HTTP + b"http://x/ 1.2.3.4 19970101000000 text/html 5\nabc\n\n"
    got = list(arc_records(io.BytesIO(_arc(version, [(b"http://a/b c", b"19970102030405", tricky), (b"http://b/", b"1997010203", b"")]))))
    assert [(r.url, r.content) for r in got] == [("http://a/b c", tricky), ("http://b/", b"")]
    assert got[0].captured.isoformat() == "1997-01-02T03:04:05+00:00"


def test_cut_off_arc_files_are_refused():
    with pytest.raises(ValueError, match="cut off"):
        list(arc_records(io.BytesIO(_arc(1, [(b"http://a/", b"19970102030405", b"abcdef")])[:-4])))


def test_captures_become_responses_and_revisits(spark, tmp_path):
    page, other = b"<p>" + b"\xff\r\n\r\nWARC/1.0\r\n" * 20, b"tiny"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.arc").write_bytes(_arc(1, [
        (b"http://late/", b"19980101000000", HTTP + page), (b"http://early/", b"19970101000000", HTTP + page),
        (b"http://s1/", b"19970101000000", HTTP + other), (b"http://s2/", b"19970101000001", other)]))
    write_warc_from_arc(read_arc(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    got = {r.url: r for r in read_warc(spark, str(tmp_path / "out")).collect()}
    assert {u: r.type for u, r in got.items()} == {"http://late/": "revisit", "http://early/": "response",
                                                   "http://s1/": "response", "http://s2/": "response"}
    late, early = got["http://late/"], got["http://early/"]
    assert bytes(early.content) == HTTP + page and bytes(late.content) == HTTP
    assert (late.payload_bytes, late.payload_digest) == (early.payload_bytes, early.payload_digest) == (len(page), early.payload_digest)
    assert (late.refers_to_url, late.refers_to_date) == ("http://early/", "1997-01-01T00:00:00Z")
    assert bytes(got["http://s2/"].content) == other


def test_alpha_meets_its_limit():
    sizes = [(1e6, 1), (1e5, 3), (1e3, 1)]
    alpha = find_alpha(sizes, max_repetitions=3.0)
    assert math.isclose(repetitions(1e3, 1e6, alpha), 3.0, rel_tol=1e-6)
    target = find_alpha(sizes, target_entropy=1.2)
    assert math.isclose(mix_entropy(sizes, target), 1.2, rel_tol=1e-6)
    assert find_alpha(sizes, max_repetitions=1e9) == 0.0 and find_alpha([]) == 1.0


def test_small_sources_are_repeated_and_nothing_is_left_out(spark):
    rows = [(i, "w " * 50, "big" if i % 10 else "small", 1) for i in range(4000)] + [(5000, None, None, 1), (5001, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    got = mixture(docs, max_repetitions=1.5).collect()
    assert {r.doc_id for r in got if r._epoch == 0} == {r[0] for r in rows}
    reads = sum(r.source == "small" for r in got) / 400
    assert 1.4 < reads < 1.65 and sum(r.source == "big" for r in got) == 3600
    assert all(0 <= r._position <= 1 for r in got) and got[0].__fields__[:4] == docs.columns
    assert mixture(docs.limit(0)).collect() == []


def test_pipeline_keeps_clean_documents(spark, sf0001):
    pipeline = pytest.importorskip("corpus_pipeline")
    result = pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = result.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()
    assert [name for name, _ in pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "source_mix", "token_ids"]
