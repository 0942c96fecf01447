"""Small edge-case tables covering ties, nulls, boundary values and malformed records.

All data is synthetic, including the corrupt files and pages.
"""

import io
import json
import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from daybook.schemas import CONSUMPTION

DAYS = [
    date(2024, 2, 27),
    date(2024, 2, 28),
    date(2024, 3, 1),
    date(2024, 3, 2),
    date(2024, 3, 10),
    date(2024, 3, 11),
]
CUSTOMER_CSV_HEADER = (
    "CustomerId,Surname,CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,IsActiveMember,"
    "EstimatedSalary,Exited"
)


def archive(text, member="Bank_Churn.csv", compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        zip_file.writestr("backup/Bank_Churn.csv", f"{CUSTOMER_CSV_HEADER}\n666\n")
        zip_file.writestr(member, text)
    return buffer.getvalue()


def card(href, inner_html=""):
    return f'<article><a href="{href}">link</a>{inner_html}</article>'


def _generate_readings(choose):
    # The first two start times fall just before a DST transition in the session time zone.
    start_times = [
        datetime(2023, 3, 12, 1, 58),
        datetime(2023, 11, 5, 0, 58),
        datetime(2023, 12, 31, 23, 58),
    ]
    gap_seconds = [
        0.25,
        1,
        20,
        20,
        59,
        600,
        1800,
        3 * 3600,
        3 * 3600 + 0.000001,
        30 * 3600,
    ]
    timestamps = []
    for timestamp in [
        *start_times,
        datetime(2024, 3, 10, 2, 10),
        datetime(2024, 12, 29, 22, 0),
    ]:
        for _ in range(150):
            timestamps.append(timestamp)
            timestamp += timedelta(seconds=choose(gap_seconds[: choose([5, 7, 7, 10])]))
    loads = [
        None,
        "0",
        "-3.5",
        "1.005",
        "2.675",
        "9000",
        *[f"{100 + n}.00005" for n in range(14)],
    ]

    def choose_decimal(choices):
        text = choose(choices)
        return text and Decimal(text)

    return [
        {
            "id": (index * 7919) % 1009 - 300,
            "datetime": timestamp,
            "temperature": (
                None
                if timestamp.month == 11
                else choose_decimal([None, "-5.5", "0.005", "21.125", "40"])
            ),
            "humidity": choose_decimal([None, "12.25", "55.55", "100"]),
            "wind_speed": choose_decimal(["0.001", "0.002", "7.5"]),
            "general_diffuse_flows": Decimal("3.3"),
            **{
                zone: choose_decimal(loads) if index % 97 > 6 else Decimal(5000 + index)
                for zone in CONSUMPTION
            },
        }
        for index, timestamp in enumerate(timestamps)
    ]


def _generate_csv_lines(choose):
    timestamps = [
        "2023-03-12 01:58:00",
        "2024-03-10 02:10:00",
        *[f"2024-04-01 00:{minute:02}:00" for minute in range(40)],
    ]
    edge_case_timestamps = [
        "",
        '""',
        "2023-02-29 00:00:00",
        "2024-04-01 24:00:00",
        "2024-4-1 00:00:00",
        "2024-04-01T00:00:00",
    ]
    values = [
        "1",
        "",
        " 2.5 ",
        '"3.25"',
        '" 4 "',
        "+.5",
        "7.",
        "-0.0005",
        "9999.994",
        "1.0049999",
    ]
    edge_case_values = [
        "9999.995",
        "-10000000",
        "1e3",
        "12d",
        "NaN",
        '"12,5"',
        "--",
        "1" * 45,
    ]
    lines = [
        "",
        "   ",
        "a,b",
        ",,,,,,,,",
        "2024-05-01 00:00:00,,,,,,,,",
        "2024-05-01 00:00:00,,,,,,,,,",
    ]
    for _ in range(220):
        timestamp = choose(
            [choose(timestamps)] * 6
            + [f' "{choose(timestamps)}" ', choose(edge_case_timestamps)]
        )
        lines.append(
            ",".join(
                [
                    timestamp,
                    *[
                        choose(values * 12 + edge_case_values)
                        for _ in range(choose([8] * 12 + [7, 9]))
                    ],
                ]
            )
        )
    file_lines = [("header-only.csv", 1, "Time,Temp")]
    file_lines += [(f"f{n % 5}.csv", n // 5 + 2, line) for n, line in enumerate(lines)]
    file_lines.append(("f0.csv", 1, "2024-06-01 00:00:00,1,1,1,1,1,1,1,1"))
    return [
        {
            "line_id": (index * 31) % 229 - 50,
            "file_name": file_name,
            "line_no": line_no,
            "received_at": datetime(2024, 3, 10, 2, 30)
            + timedelta(days=choose(range(40))),
            "line": line,
        }
        for index, (file_name, line_no, line) in enumerate(file_lines)
    ]


def _generate_archives():
    valid_csv = f'{CUSTOMER_CSV_HEADER}\n1,"O\'Neil, ""Jr""",700,North,F,30,1,1.005,1,1,2.675,1\n\n'
    valid_csv += '2,"two\nlines",699,North,M,31,2,0,2,0,1e3,0\n'
    large_csv = CUSTOMER_CSV_HEADER + "".join(
        f"\n{n},S,{600 + n % 200},South,F,40,3,{n}.5,1,{n % 3},10,{n % 2}"
        for n in range(2000)
    )
    contents = [
        archive(valid_csv),
        archive(valid_csv),
        archive(large_csv),
        archive(
            f'\ufeff"Exited",Extra,Surname,CustomerId\r\n1,x, pad\\ ,+7\r\n2,y,"",{2**63},surplus\r\n0\r\n""\r\n'
        ),
        archive(
            'Age,Balance,EstimatedSalary,Tenure\n12d,"12,5",1e999, 3\n4.0,NaN,-.5E+2,٣\n'
        ),
        archive(CUSTOMER_CSV_HEADER),
        archive(""),
        archive(valid_csv, member="bank_churn.csv"),
        archive(valid_csv)[:-30],
        archive(large_csv, compression=zipfile.ZIP_STORED).replace(
            b"1999,S", b"1999,X"
        ),
        b"not a zip",
        b"",
    ]
    rows = [(DAYS[index % 2], content) for index, content in enumerate(contents)] + [
        (DAYS[2], None)
    ]
    return [
        {
            "archive_id": index,
            "process_date": day,
            "file_name": f"{index}.zip",
            "content": content,
        }
        for index, (day, content) in enumerate(rows)
    ]


def _generate_customers(choose):
    amounts = [None, float("nan"), 0.0, -0.0, 1.005, 2.675, -40.0, 123456.785, 9e9]
    values_by_column = {
        "surname": [None, "", "Ünal", "𝒜da"],
        "credit_score": [None, -1, 0, 699, 700, 749, 850],
        "geography": [None, "", "*", "North", "north", "North ", "Ｎord", "𝒩ord"],
        "gender": [None, "F", "M"],
        "age": [None, 30, 31, 999],
        "tenure": [None, -1, 0, 1, 5],
        "balance": amounts,
        "num_of_products": [None, 1, 2, 10],
        "is_active_member": [None, -1, 0, 1, 2],
        "estimated_salary": amounts,
        "exited": [None, 0, 0, 0, 1, 2],
    }
    customer_ids = [None, 2**60, 2**60 + 1, *range(-3, 45)]
    states = {
        key: {column: choose(values) for column, values in values_by_column.items()}
        for key in customer_ids
    }
    rows = [{"process_date": DAYS[3]}]
    for day in DAYS[:3] + DAYS[4:]:
        for customer_id, state in states.items():
            for _ in range(choose([0, 1, 1, 1, 1, 2])):
                changed_column = choose([*values_by_column, "exited", "exited"])
                state[changed_column] = choose(values_by_column[changed_column])
                rows.append({"process_date": day, "customer_id": customer_id, **state})
    rows.append({"process_date": DAYS[0], "geography": "Nowhere"})
    return [{"record_id": (index * 211) % 997, **row} for index, row in enumerate(rows)]


def _generate_pages(choose):
    def build_star_links(*texts):
        return "".join(f'<a href="/x/y/stargazers">{text}</a>' for text in texts)

    star_counts = [
        "1,234",
        "1 234",
        "1.5K",
        "32.3k",
        "12.5",
        "1.2m",
        "k",
        "",
        "-3",
        "+0",
        "9" * 20,
        "1e30k",
        "1d",
        ".5k",
    ]
    pages = [
        "".join(
            card(f"/stars/n{index}", build_star_links(text))
            for index, text in enumerate(star_counts)
        ),
        card("/a/b", build_star_links("Star", "5"))
        + card("/a/c", build_star_links("0", "Star")),
        card("/a/d", build_star_links("x", "0"))
        + card("/a/e", build_star_links("0", "7", "8")),
        card("/a/b")
        + card("/a/b", '<a href="/other/link">x</a>')
        + card("/A/b")
        + card("/None/nan", "<p>nan</p>"),
        card("/x/my-collections") + card("/sponsors/x") + card("/a/b/c"),
        card("/a/b\n") + card("/é/日本²") + card("/Topics/x"),
        card(
            "/t/t",
            "<p></p><p>SIGN IN</p><p>design in Go</p><p>a <b>b</b> &amp; c < d\xa0</p>",
        ),
        card(
            "/t/u",
            '<time datetime="late">x</time><relative-time datetime="">May 1</relative-time>',
        ),
        card(
            "/t/v",
            '<a href="/topics/x"></a><a href>y</a><a>z</a><a title=">" href=/topics/y/>w</a><a href="/q"/>v',
        ),
        "<DIV><ARTICLE><A HREF='/up/per'>x<article><p>in<p>ner</b> tail</div><p>outside<article/><p>after",
        "<!-- <article> --><script>'<article>'</script><article><style>p{}</style><script/><p>x<!-- -->y<br>z",
        "<article><p>x<![odd]>y<a href='/cut/off?a=1&amp;b'>t",
        "<p>no cards</p>",
        "",
        None,
    ]
    fragments = ["<article>"] * 3 + [
        "</article>",
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "</a>",
        "<p/>",
        "<br>",
    ]
    fragments += [" word ", "&lt;", "7k", "<time>"]
    fragments += [
        '<a href="/r/one">',
        '<a href="/r/two">',
        '<a href="/topics/t">',
        '<a href="/r/one/stargazers">',
    ]
    fragments += [
        '<span itemprop="programmingLanguage">',
        "</span>",
        "<!-- c -->",
        "<script><p></script>",
    ]
    pages += ["".join(choose(fragments) for _ in range(30)) for _ in range(40)]
    responses = [
        (200, datetime(2024, 3, 10, 2, 30, 0, index % 3), html)
        for index, html in enumerate(pages)
    ]
    for status in (199, 299, 300, None):
        responses.append(
            (
                status,
                datetime(2024, 2, 28, 23, 59),
                card("/a/b", build_star_links(status)),
            )
        )
    responses += [(503, datetime(2024, 3, 11), card("/only/failed"))]
    return [
        {
            "page_id": (index * 37) % 101,
            "url": "/explore",
            "fetched_at": fetched_at,
            "http_status": status,
            "html": html,
        }
        for index, (status, fetched_at, html) in enumerate(responses)
    ]


def _generate_repositories(choose):
    topics = [None, "", "nan", "cli", "CLI", "web", "ｗeb", "𝓌eb", "data", "api"]
    rows = [("lonely", "day", DAYS[3], "x", {"topics": []})]
    for index in range(70):
        owner = choose(
            ["None", "nan", "", "big", "big", "big", "Big", "𝒷ig", f"o{index}"]
        )
        language = choose(["Go"] * 6 + ["C"])
        chained_topics = [f"t{index // 3}", f"t{index // 3 + 1}"]
        for day in DAYS[:3] + DAYS[4:]:
            for fetch_index in range(choose([0, 1, 1, 1, 2])):
                updated_at_values = [
                    f"{choose(DAYS)}T02:{choose(range(3)):02}:00Z"
                ] * 8 + [None, "", "nan", "yesterday", str(day)]
                updated_at_values += [
                    "2023-02-29T00:00:00Z",
                    "2024-01-01T00:00:00+00:00",
                    "1969-12-31T23:59:59Z",
                ]
                fields = {
                    "description": choose(
                        [None, "", "None", "nano", "a\ttab and\na break"]
                    ),
                    "language": choose([language] * 8 + [None, "", "nan", "go"]),
                    "topics": [choose(topics) for _ in range(choose(range(4)))]
                    + chained_topics,
                    "stars": choose([None, 0, -1, 1, 100, 100, 200, 200, 300, 300]),
                    "updated_at": choose(updated_at_values),
                }
                fetched_at = f"{day - timedelta(days=choose([0, 0, 3]))}T0{fetch_index}:00:{day.day:02}+00:00"
                rows += [(owner, f"r{index}", day, fetched_at, fields)] * choose(
                    [1, 1, 1, 2]
                )
    for name, start in (("a", 20), ("b", 85)):
        rows.append(
            (
                "long",
                name,
                DAYS[0],
                "x",
                {"topics": [f"t{n}" for n in range(start, start + 70)]},
            )
        )
    return [
        {
            "owner": owner,
            "name": name,
            "full_name": f"{owner}/{name}",
            "url": f"/{owner}/{name}",
            "process_date": day,
            "fetched_at": fetched_at,
            **fields,
        }
        for owner, name, day, fetched_at, fields in rows
    ]


def _generate_stored_files():
    reading_prefix = (
        '{"id": 1, "datetime": "2022-03-13T02:30:00.5", "temperature": 1.0005'
    )
    reading_prefix += ', "humidity": 9999.995, "wind_speed": 1e-3'
    zones_suffix = ', "power_consumption_zone1": 1, "power_consumption_zone2": -2.000005, "power_consumption_zone3": 30}'
    malformed_json = [
        None,
        "",
        " \n\t",
        "[",
        "[1]",
        "[null]",
        '[{"a": 1}] x',
        '[{"a": 1}],[]',
        "[{'a': 1}]",
        '[{"a": NaN}]',
    ]
    malformed_json += [
        '{"a": 1}\n{"a":',
        '{"a": 1} {"a": 2}',
        '{"a": 1}\n[]',
        '{"a": 1}\nnull',
        '{\n"a": 1\n}',
    ]
    malformed_json += [
        '[{"c":1}],null]} trailing junk',
        '{"d":1},null]} junk',
        '[{"c":1}]],"found":[[{"d":1}]',
    ]
    topic_values = [
        ["a", None, "", "a"],
        "['a', \"it's\"]",
        "['a',]",
        " ['a']",
        "['a'",
        "[print('x')]",
        "[1]",
    ]
    topic_values += [
        "a,b",
        None,
        3,
        "[]",
        "['a'] + ['b']",
        r"['a\xa0b', 'c\\x', 'd\'e']",
    ]
    star_counts = [
        12,
        12.9,
        -0.5,
        "12.9",
        "-3",
        "1e3",
        "1k",
        "1,204",
        "1d",
        None,
        True,
        1e30,
        2**63 - 1,
    ]
    repositories = [
        {
            "0": 0,
            "owner": "None",
            "name": "nan",
            "topics": topics,
            "stars": stars,
            "fetched_at": "None",
        }
        for topics, stars in zip(topic_values, star_counts, strict=True)
    ]
    customers = [
        {
            "CustomerId": 1,
            "Surname": "",
            "Age": 4.5,
            "Balance": 3,
            "Exited": "1",
            "Tenure": True,
            "Other": [],
        },
        {
            "CreditScore": 600.0,
            "Balance": True,
            "EstimatedSalary": None,
            "NumOfProducts": [1],
        },
        {
            "CustomerId": 2**63,
            "Surname": 'Ü"\n',
            "Balance": "1.5",
            "EstimatedSalary": 1e-7,
            "age": 3,
            "Gender": None,
        },
        {},
    ]
    files = [
        (source, text)
        for source in ("db", "file", "web")
        for text in [*malformed_json, "[]"]
    ] + [
        ("db", f"\n [{reading_prefix}{zones_suffix},\n{reading_prefix}}}]\n"),
        (
            "db",
            f'{reading_prefix}{zones_suffix}\r\n \r\n{{"datetime": null}}\n{{"datetime": "2022-02-30T00:00:00"}}\n',
        ),
        (
            "db",
            '{"datetime": "2022-01-01T00:00:00Z"}\n{"datetime": "2022-01-01T00:00:00", "id": "x", "humidity": []}',
        ),
        ("db", "\tdatetime\n0\t2022-01-01T00:00:00\n"),
        ("file", json.dumps(customers, indent=2)),
        ("file", json.dumps(customers[0])),
        ("web", json.dumps(repositories)),
        ("web", "\n".join(map(json.dumps, repositories))),
        (
            "web",
            '\t12\towner\tdescription\tstars\r\n0\t0\tme\t"a\tb\n""c"""\t7\tsurplus\r\n\r\n1\t\t""\n',
        ),
        ("web", '\towner\tdescription\n2\t5" disk\t"cut\noff'),
        ("web", "\towner\tname\n"),
        ("web", '[{"b":{"x":1,"x":2}}]'),
        ("web", '{"a":1,"a":2}'),
        ("web", "only an index\n0\n1\n"),
    ]
    dated_files = [(source, DAYS[0], text) for source, text in files] + [
        ("db", DAYS[1], "["),
        ("db", DAYS[2], reading_prefix + "}"),
    ]
    return [
        {
            "file_id": file_id,
            "source": source,
            "process_date": day,
            "object_key": f"{file_id}.json",
            "content": text,
        }
        for file_id, (source, day, text) in enumerate(dated_files, start=-2)
    ]


def tables(seed=1):
    choose = random.Random(seed).choice
    return {
        "power_consumption": _generate_readings(choose),
        "power_csv_lines": _generate_csv_lines(choose),
        "bank_archives": _generate_archives(),
        "bank_snapshots": _generate_customers(choose),
        "listing_pages": _generate_pages(choose),
        "repo_snapshots": _generate_repositories(choose),
        "bronze_files": _generate_stored_files(),
    }
