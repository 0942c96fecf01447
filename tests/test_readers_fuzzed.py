"""Fuzz tests for the Python HTML and ZIP readers. All input corruption is synthetic."""

import random
import time
import zipfile

from daybook.sources.html_reader import read_articles
from daybook.sources.zip_reader import read_member
from tests.support import plain
from tests.support.awkward import archive

HTML_FRAGMENTS = """
    <article> <ARTICLE\tclass=x> <article/> </article> </Article\t> <p> </p> <p\t/> <div> </div> <b> </b> <br> </br>
    <a> <a\thref> <a\thref=/a/b> <a\thref=/a/b/> <A\tHREF='/x>y'> <a\ttitle="href=no"\thref="/c&amp;d">
    </a> <a\thref="/e"/>
    <a\tdata-href="/no"> <a\thref\t=\t"/spaced"> <a\thref="/1"\thref="/2"> <img\tsrc="<p>"> <!--<p>--> <!DOCTYPE\thtml>
    <script>"<p>"</script> <STYLE>p>a{}</STYLE> <script/> word \xa0 &nbsp; &amp; &#x41; &lt;p&gt; 1<2 >
""".split(" ")


def test_read_articles_matches_standard_parser():
    rng = random.Random(6)
    for _ in range(3000):
        html = "<article>" + "".join(
            rng.choices([*filter(None, HTML_FRAGMENTS), " "], k=rng.randrange(25))
        )
        actual = [
            (
                [element[1:] for element in elements if element[0] == "a"],
                [text for tag, _, text in elements if tag == "p"],
            )
            for _, elements in read_articles(html)
        ]
        assert actual == [
            (
                [(a.get("href"), plain.text_of(a)) for a in article.iter("a")],
                list(map(plain.text_of, article.iter("p"))),
            )
            for article in plain.find_articles(html)
        ], html


def test_pathological_html_parses_in_linear_time():
    start_time = time.perf_counter()
    for fragment in (
        "<a ",
        '<a x="',
        "<!--",
        "<script ",
        "<script>",
        "<",
        "<div></b>",
        "<a =' >",
    ):
        assert len(list(read_articles("<article>" + fragment * 100_000))) == 1
    assert time.perf_counter() - start_time < 30


def test_corrupt_archive_yields_all_records_or_none():
    rng = random.Random(7)
    for compression in (
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
        zipfile.ZIP_BZIP2,
        zipfile.ZIP_LZMA,
    ):
        valid_zip = archive("Id,Name\n" + "1,one\n" * 20, compression=compression)
        for _ in range(1500):
            corrupt_zip = bytearray(valid_zip)
            corrupt_zip[rng.randrange(len(valid_zip))] = rng.randrange(256)
            chunks = list(read_member(bytes(corrupt_zip), "Bank_Churn.csv"))
            complete_chunks = [
                (None, ["Id", "Name"], None, None),
                (None, ["Id", "Name"], 0, [["1", "one"]] * 20),
            ]
            assert chunks in (
                complete_chunks,
                [("unreadable", None, None, None)],
                [("member_missing", None, None, None)],
            )
