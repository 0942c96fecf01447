"""Simple, unoptimized row-by-row reference parsers used to verify the Spark jobs."""

import ast
import csv
import io
import json
import math
import re
import zipfile
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from daybook.schemas import CUSTOMER, MEASURES, REPOSITORY

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _to_int64(number):
    return int(number) if -(2**63) <= number < 2**63 else None


def integer(text):
    return _to_int64(int(text)) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def _parse_double(text):
    return (
        float(text)
        if NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def _to_pascal_case(name):
    return "".join(word.capitalize() for word in name.split("_"))


def read_archive(archive):
    """Return an archive's status and its CSV rows, starting with the header."""
    try:
        text = (
            zipfile.ZipFile(io.BytesIO(archive["content"]))
            .read("Bank_Churn.csv")
            .decode("utf-8-sig")
        )
    except KeyError:
        return "member_missing", []
    except zipfile.BadZipFile:
        return "unreadable", []
    return "landed", [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def extract_archive_customers(archives):
    parsers = {
        "string": lambda text: text or None,
        "bigint": integer,
        "double": _parse_double,
    }
    for archive in archives:
        _, rows = read_archive(archive)
        for row in rows[1:]:
            fields = dict(zip(rows[0], row, strict=False))
            customer = {
                name: parsers[dtype](fields.get(_to_pascal_case(name), ""))
                for name, dtype in CUSTOMER.items()
            }
            yield {
                "archive_id": archive["archive_id"],
                "process_date": archive["process_date"],
                **customer,
            }


class _HTMLTreeParser(HTMLParser):
    """Parse HTML into an element tree, representing each text node as a '#text' element."""

    def __init__(self, html):
        super().__init__()
        self.root = Element("#root")
        self.path, self.piece = [self.root], None
        self.feed(re.sub(r"<!\[[^>]*>", "<!---->", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        self.piece = None
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.piece = None
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.piece = None

    handle_decl = handle_comment

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            if self.piece is None:
                self.piece = SubElement(self.path[-1], "#text")
            self.piece.text = (self.piece.text or "") + data


def find_articles(html):
    return _HTMLTreeParser(html).root.iter("article")


def text_of(element):
    return "".join(node.text.strip() for node in element.iter("#text"))


def _parse_star_count(text):
    text = text.replace(",", "").replace(" ", "")
    if text[-1:] in ("k", "K") and NUMBER_PATTERN.fullmatch(text[:-1]):
        return _to_int64(float(text[:-1]) * 1000)
    return integer(text)


def _parse_card(article):
    links = [
        (a.get("href"), text_of(a)) for a in article.iter("a") if "href" in a.attrib
    ]
    paragraphs = [text_of(p) for p in article.iter("p")]
    candidates = [href for href, _ in links if re.fullmatch(r"/[\w.-]+/[\w.-]+", href)]
    href = next(
        (
            href
            for href in candidates
            if not re.search("marketplace|topics|trending|collections", href)
        ),
        None,
    )
    star_counts = [
        _parse_star_count(text) for target, text in links if "/stargazers" in target
    ]
    time_elements = [*article.iter("relative-time"), *article.iter("time")]
    return {
        "link_hrefs": [target for target, _ in links],
        "link_texts": [text for _, text in links],
        "paragraphs": paragraphs,
        "href": href,
        "owner": href and href.split("/")[1],
        "name": href and href.split("/")[2],
        "full_name": href and href[1:],
        "outcome": "kept" if href else "excluded" if candidates else "no_link",
        "description": next(
            (text for text in paragraphs if text and "sign in" not in text.lower()),
            None,
        ),
        "language": next(
            map(text_of, article.iterfind(".//span[@itemprop='programmingLanguage']")),
            None,
        ),
        "topics": [text for target, text in links if target.startswith("/topics/")],
        "stars": next(
            filter(None, star_counts), star_counts[-1] if star_counts else None
        ),
        "updated_at": next(
            (element.get("datetime") or text_of(element) for element in time_elements),
            None,
        ),
    }


def succeeded(page):
    return page["http_status"] in range(200, 300)


def cards(pages):
    """Yield each parsed card merged with its page's fields, ordered by page ID and position."""
    for page in sorted(pages, key=lambda page: page["page_id"]):
        page_cards = [
            _parse_card(article) for article in find_articles(page["html"] or "")
        ]
        hrefs = [card["href"] for card in page_cards]
        for index, card in enumerate(page_cards):
            outcome = (
                "duplicate"
                if card["href"] and card["href"] in hrefs[:index]
                else card["outcome"]
            )
            yield {
                **page,
                **card,
                "card_pos": index + 1,
                "outcome": outcome,
                "process_date": page["fetched_at"].date(),
            }


def extract_page_repositories(pages):
    first_card_by_key = {}
    for card in cards(filter(succeeded, pages)):
        if card["href"]:
            url = "https://code.example.com" + card["href"]
            first_card_by_key.setdefault(
                (card["process_date"], url), {**card, "url": url}
            )
    return [
        {name: card[name] for name in ["process_date", *REPOSITORY]}
        for card in first_card_by_key.values()
    ]


def _parse_strict_json(text):
    return json.loads(text, parse_float=Decimal, parse_constant=int)


def parse_file(file):
    """Return a file's detected format and its records; the records are None if the file cannot be parsed."""
    text = file["content"] or ""
    file_format = {"": "empty", "[": "json_array", "{": "json_lines"}.get(
        text.lstrip(" \t\r\n")[:1], "tsv"
    )
    if file_format == "tsv":
        header, *rows = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter="\t")
        )
        padded = [row + [""] * len(header) for row in rows]
        return file_format, [
            {
                name: value or None
                for name, value in zip(header[1:], row[1:], strict=False)
            }
            for row in padded
        ]
    try:
        lines = filter(str.strip, text.split("\n"))
        records = (
            list(map(_parse_strict_json, lines))
            if file_format == "json_lines"
            else _parse_strict_json(text)
        )
    except ValueError:
        return file_format, None
    return file_format, (
        records if all(isinstance(record, dict) for record in records) else None
    )


def _iter_records(files, source, formats):
    for file in files:
        file_format, records = parse_file(file)
        if file["source"] == source and file_format in formats:
            for record in records or ():
                yield {
                    "file_id": file["file_id"],
                    "process_date": file["process_date"],
                }, record


def _parse_measure(value, data_type):
    precision, scale = map(int, re.findall(r"\d+", data_type))
    if type(value) not in (int, Decimal) or abs(value) > 10**precision:
        return None
    value = Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return value if abs(value) < 10 ** (precision - scale) else None


def file_readings(files):
    for metadata, record in _iter_records(files, "db", ("json_array", "json_lines")):
        try:
            timestamp = datetime.fromisoformat(record.get("datetime") or "")
        except ValueError:
            continue
        if timestamp.tzinfo is None:
            measures = {
                name: _parse_measure(record.get(name), data_type)
                for name, data_type in MEASURES.items()
            }
            yield {
                **metadata,
                "id": integer(str(record.get("id"))),
                "datetime": timestamp,
                **measures,
            }


def file_customers(files):
    parsers = {
        "string": lambda value: value,
        "bigint": lambda value: _to_int64(value) if type(value) is int else None,
        "double": lambda value: float(value) if type(value) in (int, Decimal) else None,
    }
    for metadata, record in _iter_records(files, "file", ("json_array",)):
        yield {
            **metadata,
            **{
                name: parsers[dtype](record.get(_to_pascal_case(name)))
                for name, dtype in CUSTOMER.items()
            },
        }


def _parse_topics(value):
    if isinstance(value, str) and value.startswith("["):
        try:
            value = ast.literal_eval(value)
        except (SyntaxError, ValueError):
            return []
        if not all(isinstance(item, str) for item in value):
            return []
    return list(filter(None, value)) if isinstance(value, list) else []


def file_repositories(files):
    for metadata, record in _iter_records(
        files, "web", ("json_array", "json_lines", "tsv")
    ):
        row = {
            name: "" if record.get(name) in (None, "None", "nan") else record[name]
            for name in REPOSITORY
        }
        stars = str(record.get("stars"))
        yield {
            **metadata,
            **row,
            "name": record.get("name"),
            "fetched_at": record.get("fetched_at"),
            "topics": _parse_topics(record.get("topics")),
            "stars": (NUMBER_PATTERN.fullmatch(stars) and _to_int64(Decimal(stars)))
            or 0,
        }


def parse_valid_lines(lines):
    """Return the valid CSV lines with their parsed values, ordered by line ID."""
    valid_lines = []
    for line in sorted(lines, key=lambda line: line["line_id"]):
        timestamp, *values = [
            field.strip(" ")
            for field in next(csv.reader([line["line"]], skipinitialspace=True))
        ] or [""]
        if (
            line["line_no"] == 1
            or len(values) != 8
            or not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp)
        ):
            continue
        numbers = [
            (
                Decimal(text)
                if NUMBER_PATTERN.fullmatch(text) and "e" not in text.lower()
                else None
            )
            for text in values
        ]
        measures = dict(
            zip(MEASURES, map(_parse_measure, numbers, MEASURES.values()), strict=True)
        )
        with suppress(ValueError):
            if list(measures.values()).count(None) == values.count(""):
                valid_lines.append(
                    {**line, "datetime": datetime.fromisoformat(timestamp), **measures}
                )
    return valid_lines
