"""Small test datasets dense with edge cases. All values, including malformed ones, are synthetic."""

import datetime
import math
import random

MIDNIGHT = 1_705_276_800  # 2024-01-15 00:00:00 UTC, a Monday.

PRODUCTS = [
    None,
    "",
    " ",
    "Lamp",
    "lamp",
    "Lamp ",
    '"Q" 12"',
    "a,b",
    "é",
    "e\u0301",
    "😀",
    "\uffee",
]
PRODUCTS += [f"P{number}" for number in range(8)]
AMOUNTS = [None, 0.0, 0.25, -0.25, 1.5, 20.0, -75.5, 1e9]
SALE_DATES = [
    None,
    "",
    "2024-1-5",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
]
SALE_DATES += [
    "9999-12-31",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-01-05 00:00:00",
    "٢٠٢٤-01-05",
]
SALE_DATES += [
    "1582-10-10",
    "2023-12-27",
    "2023-12-31",
    "2024-01-01",
    "2024-01-03",
    "2024-03-05",
]
MONTHS = [
    (2023, 1),
    (2023, 11),
    (2023, 12),
    (2024, 1),
    (2024, 2),
    (2024, 13),
    (2024, 0),
    (-1, 5),
]

EVENT_TYPES = ["login", "view", "click", "purchase"] * 4 + ["view", "view", "logout"]
EVENT_TYPES += [None, "", "VIEW", "login ", "a,b", "two\nlines"]
EVENT_DATES = [
    "2024-01-14",
    "2024-01-15",
    "2024-01-16",
    "2024-02-01",
    "2024-02-14",
    "2024-03-02",
]
EVENT_DATES += ["", "2024-02-30", "a/b=c%2F+d 'e' ${f}"]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    1_705_276_800_000,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
]
EDGE_CASE_TIMESTAMPS += [-62_135_596_800, -62_135_596_801, -(2**63)]
PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "null",
    "7",
    '"page"',
    '[{"page":"listed"}]',
    '{"page":"cut',
    '{"page":"a"} trailing',
    '{"page":"a"}{"page":"b"}',
    '{"page":"a"},{"page":"b"}',
    '{"page":"a"}}',
    "{'page':'single'}",
    '{"page":"raw\ttab"}',
    '{"page":"bad \\x escape","ip":"10.0.0.1"}',
    '{"Page":"upper"}',
    '{"page":null,"ip":null,"amount":null}',
    '{"page":"","ip":""}',
    '{"via":{"page":"nested","ip":"10.0.0.9"}}',
    ' {\r\n "p\\u0061ge" : "h\\u006fme" ,\t"id" : "7" } ',
    '{"note":"\\"page\\":\\"fake\\"","session":"s,1","element":"😀"}',
    '{"product":"\\"Q\\" 12\\"","amount":-2.5e1}',
    '{"product":"Lamp","amount":20}',
    '{"amount":0.25,"product":"web only"}',
    '{"page":"' + "long " * 2000 + '"}',
]
PAYLOADS += [
    f'{{"page":"p{number % 7}","ip":"10.0.1.{number}"}}' for number in range(40)
]

MESSAGES = [
    None,
    "",
    " ",
    "\\N",
    "\\\\N",
    "a\x01b",
    "nul\x00",
    '"',
    '""',
    "\ufeffmark",
    "#1",
    "\t",
]
MESSAGES += [
    "order 12, 7 lines",
    " ORDER 9, 31 lines ",
    "x\nreOrdered 1",
    "\rorder",
    "ｏrder ٣",
]
MESSAGES += ["path\\", "é😀\u2028", "big " * 3000]
LEVELS = [
    "DEBUG",
    "INFO",
    "WARN",
    "ERROR",
    "ERROR",
    " error ",
    "Warn",
    "\tERROR",
    "ınfo",
    "",
    " ",
]
LEVELS += [None, "NOTICE"]
LOG_DAYS = [
    (2023, 12, 31),
    (2024, 1, 1),
    (2024, 1, 7),
    (2024, 1, 8),
    (2024, 1, 14),
    (2024, 1, 15),
]
LOG_DAYS += [(2024, 1, 132), (2024, 2, 14), (2024, 2, 15), (2024, 2, 32), (2024, 3, 1)]
LOG_DAYS += [(300_000, 1, 1)]

NINES = "9" * 18
VALID_LINES = {
    "sales": [
        "1,Lamp,1.50,2024-01-02",
        ",,,",
        '-7, "Q" ,-3,x',
        "07,é😀,0.25,",
        f"{NINES},\\N,5,y",
    ],
    "sales_short": ["1,Lamp,1.5", ",,", "2,\t,-0.5"],
    "events": [
        '1,view,{"a":"b","c":[1,2]},1705276800',
        ",,,",
        ",,,,,",
        "2, x ,\r,-1",
        f"3,a,b,{NINES}",
    ],
    "logs": [
        "a,one, two,INFO",
        ",,",
        " , , ",
        '"b",\\,\\\\, warn ',
        "\ufeffc,\\N,x\x01y",
        "#,\x00,ınfo",
    ],
}
MALFORMED_LINES = [
    "id,product,amount,sale_date",
    "1",
    "\t",
    "1,a",
    "1,a,2,b,c",
    " 1,a,2,3",
    "+1,a,2,3",
]
MALFORMED_LINES += [
    "1,a,1e3,4",
    "1,a,NaN,x",
    "1,a,.5,5.",
    "1,a,5.",
    "9" * 19 + ",a,1,1",
    "٣,a,1,1",
]
MALFORMED_LINES += ["\ufeff1,a,1,1", "-,a,1,1"]

LOAD_TARGETS = {
    "sales": (
        "Analytics",
        "SALES_data",
        "year=2024,month={n}",
        " MONTH = '0{n}' ,year=2024",
    ),
    "events": ("analytics", "user_events", "date=2024-01-0{n}", "Date='it''s a/b={n}'"),
    "logs": ("", "logs", "year=2024,month=1,day={n}", "day=0{n},month=01,year=2024"),
}
INVALID_PARTITION_SPECS = [
    None,
    "",
    " ",
    "year=2024",
    "date=",
    "date=''",
    "year=2024,month=-1",
    "date=a,date=b",
]
INVALID_PARTITION_SPECS += [
    "year=2024,month=1,",
    "year=2024,month=1234567890",
    "year=2024,month=' 1'",
]

TABLE_REQUESTS = [
    ("Shop", "T1", " A BIGINT ,b decimal(10, 2), c Integer", "D date", "ORC", None),
    ("shop", "t1", "a big int", "d int", None, None),
    ("shop", "t1", "a int not null", "d int", None, None),
    ("shop", "t1", "a int,", "d int", None, None),
    ("shop", "t1", "a int) using csv --", "d int", None, None),
    (
        "",
        "123",
        "select varchar(5), 1a array<string>",
        "_p string, q int",
        "TextFile",
        "../../up",
    ),
    (None, "moved", "a int", "b int", "", "hdfs://elsewhere/lake"),
    (None, "moved", "a boolean", "b int", "", ""),
    (None, "shop.t2", "a int", "b int", None, None),
    ("é", "t3", "a int", "b int", None, None),
    (None, "t4\n", "a int", "b int", None, None),
    (None, "t5", "a int", "A string", None, None),
    (None, "t6", "a int", " ", None, None),
    (None, "t7", "a int", "b int", " orc", None),
]


def generate_edge_case_datasets(seed=0):
    rng = random.Random(seed)
    files = _files(rng)
    return {
        "sales_data": _with_duplicates(rng, _generate_sales(rng, 400, MONTHS)),
        "sales_revisions": _with_duplicates(rng, _generate_revisions(rng)),
        "user_events": _with_duplicates(rng, _events(rng)),
        "app_logs": _with_duplicates(rng, [_generate_log(rng) for _ in range(500)]),
        "source_files": files,
        "source_lines": _generate_lines(rng, files),
        "load_requests": _generate_load_requests(rng, files),
        "table_requests": [
            (request_id, *row) for request_id, row in enumerate(TABLE_REQUESTS)
        ][::-1],
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 20) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _make_timestamp(hour):
    return datetime.datetime(2024, 4, 1, hour, tzinfo=datetime.UTC)


def _generate_sales(rng, count, months):
    ids = [None, None, 0, -(2**63), 2**63 - 1, *range(1, 120)]
    choices = (ids, PRODUCTS, AMOUNTS, SALE_DATES)
    rows = [(*map(rng.choice, choices), *rng.choice(months)) for _ in range(count)]
    return rows + [
        (500, "Lamp", math.nan, "2023-11-05", 2023, 11),
        (501, "Lamp", None, None, 2022, len(months)),
    ]


def _generate_revisions(rng):
    sales = _generate_sales(rng, 150, [(2023, 11), (2024, 1), (2024, 4)])
    return [
        (*sale, rng.choice([None, _make_timestamp(1), _make_timestamp(2)]))
        for sale in sales
    ]


def _events(rng):
    payload = '{"page":"p0","ip":"10.0.2.1"}'
    event_types = EVENT_TYPES[:4]
    edge_cases = [
        (2, event_type, payload, timestamp, "2024-01-15")
        for event_type in event_types
        for timestamp in EDGE_CASE_TIMESTAMPS
    ]
    return edge_cases + [_generate_event(rng) for _ in range(1500)]


def _generate_event(rng):
    user_id = rng.choice(
        [None, -5, 2**63 - 1, 1, 1, 1, 1, 2, 3, rng.randrange(10, 300)]
    )
    day = rng.choice([0, 0, 1, 3, 7, 30])
    offset = rng.randrange(-12, 12) * 900
    timestamp = MIDNIGHT + day * 86_400 + offset + rng.choice([-1, 0, 0, 1])
    if rng.random() < 0.05:
        timestamp = rng.choice(EDGE_CASE_TIMESTAMPS)
    return (
        user_id,
        rng.choice(EVENT_TYPES),
        rng.choice(PAYLOADS),
        timestamp,
        rng.choice(EVENT_DATES),
    )


def _generate_log(rng):
    log_id = rng.choice(["a", "b", "c", *MESSAGES[:11]])
    return log_id, rng.choice(MESSAGES), rng.choice(LEVELS), *rng.choice(LOG_DAYS)


def _files(rng):
    feeds = [
        "sales",
        "sales",
        "events",
        "logs",
        "sales_short",
        "events",
        "logs",
        "unknown",
    ] * 5
    return [
        (
            index - 3,
            f"hdfs:///in/{feed}/{index % 3}/[{index % 36}] *.csv",
            feed,
            2024,
            rng.choice([1, 1, 2, 3]),
            rng.choice([1, 2, 31]),
            _make_timestamp(rng.randrange(4)),
        )
        for index, feed in enumerate(feeds)
    ]


def _generate_lines(rng, files):
    rows = [(999, 1, "1,unlisted,1,2024-01-01")]
    for file_id, _, feed, *_ in files:
        valid = VALID_LINES.get(feed, MALFORMED_LINES)
        lines = rng.choice(
            [
                [],
                ["", "  "],
                valid,
                valid + [""],
                valid + valid[:1],
                valid + valid[1:2],
                valid + MALFORMED_LINES,
            ]
        )
        if file_id in range(5, 10):
            lines = MALFORMED_LINES + valid
        rows += [
            (file_id, *numbered_line)
            for numbered_line in enumerate(rng.sample(lines, len(lines)))
        ]
    return rng.sample(rows, len(rows))


def _generate_load_requests(rng, files):
    def maybe_replace(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    requests = []
    for request_id in rng.sample(range(-20, 200), 70):
        _, path, feed, *_ = rng.choice(files)
        database, table, *specs = LOAD_TARGETS.get(feed, LOAD_TARGETS["logs"])
        requests.append(
            (
                request_id,
                maybe_replace(database, None, "other", "analytics "),
                maybe_replace(table, None, "", "analytics.sales_data", "LOGS"),
                maybe_replace(
                    path, None, "", "/absent", *[path.rpartition("/")[0] + "/"] * 5
                ),
                maybe_replace(
                    rng.choice(specs).format(n=rng.randrange(1, 3)),
                    *INVALID_PARTITION_SPECS,
                ),
                maybe_replace(rng.choice([None, "local", "hdfs", "s3"]), "", "HDFS"),
                rng.random() < 0.3,
                rng.random() < 0.5,
                rng.random() < 0.5,
                rng.choice([None, 0, 1, -1]),
            )
        )
    return requests
