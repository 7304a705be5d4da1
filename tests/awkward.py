"""Edge-case input tables containing nulls, ties, duplicates and type mismatches.

All data is synthetic, and the malformed JSON and dates are intentional. Values are sampled
from small pools to force key collisions and exercise every tie-breaker.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from jobstrata import schemas
from tests.builders import NOON, make_arrow_table, day, sha256

SOURCES = ["greenhouse", "lever", "ashby", "ashby", "arbeitnow", "Other Feed/2"]
TOKENS = ["acme", "acme", "bolt", "café eu/+*~", "", "ALL"]
COMPANIES = [
    None,
    "",
    "Acme, Inc.",
    "ACME Inc",
    " Bolt\n",
    "東京",
    "京都",
    'Quote "Co" \\',
    "\t",
]
TITLES = [
    None,
    "",
    " \r\n",
    "Data Engineer",
    "DATA-ENGINEER",
    "ML Engineer / Data Engineer 🚀",
    "C++ Developer",
    "C# Developer",
    "SRE (Site Reliability)",
    "Außendienst",
]
LOCATIONS = [
    None,
    "",
    "Remote - Westmark",
    "remote (westmark)",
    "Port Aldery, Westmark",
    "北霧市",
    "南星町",
]
DESCRIPTIONS = [
    None,
    "",
    "Two words",
    "We use Java, SQL and C++ for a data stream. 3-5 Years.",
    "We use JavaScript; CI/CD, c# and Python python. 2+ years, 10 years, 1.50 years, 120 years",
    "java.net or .NET, R&D and r",
    "R",
]
URLS = [
    None,
    "",
    "http://a.example/1",
    "HTTPS://a.example/2",
    *(f"https://a.example/{n}" for n in range(200)),
]
DATES = [
    None,
    "",
    "soon",
    "2025",
    "10:00:00",
    "2025-02-30",
    "2025-02-03",
    "2025-02-03T00:00Z",
    "2025-02-03 23:30:00-05:00",
    "2025-03-09T02:30:00",
    "2025-02-04T04:30:00.000Z",
    "2025-02-03T10:00:00.25+05:30",
]
MARKUP = [
    "",
    " ",
    "&lt;p&gt;R&amp;amp;D&lt;/p&gt;",
    "a<br\n>b&nbsp;&#150;&copy 1 < 2",
    "<style>p{}</style>x&unknown;",
]
EPOCH_TIMESTAMPS = [0, -1, 1738578600, 1738578600123, 5.0, "1738578600", 10**15, 10**30]
MISTYPED_VALUES = [None, True, 7, 1.5, "", " ", [], ["x"], {}, {"name": 3}]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "<html>",
    '{"jobs": [',
    '{"jobs": []} trailing',
    '"a": 1}',
    "[1],[2]",
    "{'a': 1}",
]
UNEXPECTED_JSON = [
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"jobs": {"id": 1}, "data": 3}',
    "[null, 3, [], {}]",
]


def generate_edge_case_tables(seed):
    pick = random.Random(seed).choice
    silver = _make_silver_snapshots(pick)
    job_ids = sorted({row["job_id"] for row in silver}) + ["unknown"]
    landing_days = [1, 2, 5, 9, 16, 17, 24, 30, 31, 32, 46]
    bronze = [
        _make_bronze_record(pick) | {"landing_date": day(pick(landing_days))}
        for _ in range(1500)
    ]
    sources = [*SOURCES, " Lever\t", "ARBEITNOW", None, ""]
    return {
        "boards": [
            {
                "pos": 3 * n,
                "source": pick(sources),
                "token": pick([*TOKENS, None]),
                "company": pick(COMPANIES),
            }
            for n in range(30)
        ],
        "feed_pages": [
            page for fetch_id in range(150) for page in _fetch(pick, fetch_id)
        ],
        "bronze_lines": [_make_bronze_line(pick, line_no) for line_no in range(1, 200)],
        "bronze_postings": bronze + bronze[:80] + _make_short_lived_postings(pick),
        "silver_jobs": silver,
        "role_patterns": [
            {"role": role, "pattern": pattern}
            for role, patterns in {
                "Data": ["data eng", "data eng", "data", "ml "],
                "Systems": ["c++", "c#", "sre", "data-"],
                "ALL": ["außen", "🚀"],
                "Unused": ["%", "_", ".*", "Data"],
            }.items()
            for pattern in patterns
        ],
        "skill_terms": [
            {"term": term, "skill": term.upper() or "Nothing"}
            for term in [
                "java",
                "java",
                "javascript",
                "sql",
                "c",
                "c++",
                "c#",
                "ci/cd",
                ".net",
                "r",
                "data stream",
                "",
            ]
        ],
        "role_labels": [
            {
                "job_id": pick(job_ids),
                "role": pick(["Data", "Other"]),
                "labeled_at": NOON + timedelta(pick([0, 1])),
            }
            for _ in range(80)
        ],
        "pair_labels": [
            {
                "pair_id": n,
                "job_id_a": pick(job_ids),
                "job_id_b": pick(job_ids),
                "same_job": pick([True, False]),
            }
            for n in range(150)
        ],
        "pages": [
            {"page_id": n, "html": markup} for n, markup in enumerate([None, *MARKUP])
        ],
    }


def write_tables(folder, tables):
    """Write every input table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_posting(pick):
    """Build a posting with the fields of all four feeds, any of which may be missing or mistyped."""
    pay_pools = {
        "kind": ["salary", "salary", "bonus"],
        "interval": ["year", "year", "month", "hour", "project"],
        "currency": ["EUR", "EUR", "USD", "", 3],
        "min": [10, 20, 30.5, 40, 0, "10"],
        "max": [20, 55.25, 70, 90, None],
    }
    value_pools = {
        ("id", "slug"): ["1", "2", "x y", 3, 0, 12.0, 12.5, -4],
        ("title", "text"): TITLES,
        ("company_name", "department", "employmentType"): COMPANIES,
        ("location",): [*LOCATIONS, *({"name": name} for name in LOCATIONS)],
        ("categories",): [
            {
                "location": pick(LOCATIONS),
                "commitment": pick(["Not REMOTE", "Full", 1]),
                "team": "Ops",
            }
        ],
        ("workplaceType",): ["Remote", "remote-first", "hybrid"],
        ("isRemote", "remote"): [True, False, "true", 1],
        ("content", "description", "descriptionHtml", "descriptionPlain"): MARKUP,
        ("absolute_url", "hostedUrl", "jobUrl", "applyUrl", "url"): URLS[:6],
        ("updated_at", "first_published", "publishedAt"): DATES,
        ("createdAt", "created_at"): EPOCH_TIMESTAMPS,
        ("departments", "tags", "job_types", "odd.name[0]"): [
            [{"name": "Data"}],
            ["Data", "Ops"],
            [""],
        ],
        ("compensation",): [
            {
                "components": [
                    7,
                    *(
                        {key: pick(pool) for key, pool in pay_pools.items()}
                        for _ in range(3)
                    ),
                ]
            }
        ],
    }
    return {
        field: pick(pool if pick(range(6)) else MISTYPED_VALUES)
        for fields, pool in value_pools.items()
        for field in fields
        if pick(range(8))
    }


def _fetch(pick, fetch_id):
    source = pick([*SOURCES, "arbeitnow"])
    board = {
        "fetch_id": fetch_id,
        "source": source,
        "token": pick(TOKENS),
        "company": pick(COMPANIES),
    }
    started_at = NOON + timedelta(hours=pick([-12, 0, 5, 12, 24, 24 * 44]), seconds=-2)
    for page in (
        pick([[1], [1, 2], [1, 2, 3], [1, 3], [2]]) if source == "arbeitnow" else [1]
    ):
        postings = [_make_posting(pick) for _ in range(pick(range(6)))]
        body = {
            "jobs": postings,
            "data": postings,
            "links": {"next": pick([None, "", 2, *URLS[4:9]])},
        }
        payload = json.dumps(
            postings if source == "lever" else body, ensure_ascii=pick([True, False])
        )
        yield board | {
            "page": page,
            "fetched_at": started_at + timedelta(seconds=page),
            "payload": (
                payload if pick(range(5)) else pick(MALFORMED_JSON + UNEXPECTED_JSON)
            ),
            "error": None if pick(range(12)) else pick(["HTTP 503", ""]),
        }


def _make_bronze_record(pick):
    return {
        "source": pick(SOURCES),
        "board_token": pick([*TOKENS, None]),
        "source_job_id": pick([None, "", " ", *map(str, range(40))]),
        "company": pick(COMPANIES[:4] * 3 + COMPANIES),
        "title": pick(TITLES[3:5] * 6 + TITLES),
        "location": pick(LOCATIONS[:2] * 6 + LOCATIONS),
        "remote": pick([None, False, False, True]),
        "description": pick(DESCRIPTIONS),
        "apply_url": pick(URLS[:6]),
        "posted_at": pick(DATES),
        "raw_json": (
            json.dumps(_make_posting(pick))
            if pick(range(4))
            else pick(MALFORMED_JSON + UNEXPECTED_JSON)
        ),
    }


def _make_short_lived_postings(pick):
    """Build duplicate postings of one job on a dedicated board, each ingested only once."""
    job = {
        "source": "lever",
        "board_token": "flash",
        "company": "Flash",
        "title": "Data Engineer",
    }
    return [
        job
        | {"source_job_id": f"f{n}", "landing_date": day(pick([1, 2, 5, 9, 16, 46]))}
        for n in range(40)
    ]


def _make_bronze_line(pick, line_no):
    record = _make_bronze_record(pick) | {
        "remote": pick([True, 1, 0, " T ", "yes", "maybe", None]),
        "extra": {"a": 1},
    }
    record[pick(["source_job_id", "title", "posted_at", "unused"])] = pick(
        [12, True, [1], None]
    )
    partition_value = pick(["2025-03-04", "2025-02-30", "latest"])
    line = (
        json.dumps(record)
        if pick(range(4))
        else pick(MALFORMED_JSON[1:] + UNEXPECTED_JSON)
    )
    return {
        "file_path": f"bronze/source=lever/date={partition_value}/a.json",
        "line_no": line_no,
        "line": line,
    }


def _make_silver_snapshots(pick):
    snapshots = []
    for posting_id in range(90):
        source = pick(SOURCES)
        row = {
            "job_id": sha256(f"{source}|{posting_id}"),
            "source": source,
            "source_job_id": str(posting_id),
        }
        value_pools = {
            "board_token": [*TOKENS, None],
            "company": COMPANIES,
            "title": TITLES,
            "location": LOCATIONS,
            "description": DESCRIPTIONS,
            "apply_url": URLS[:4] * 20 + URLS,
            "is_remote": [True, False],
            "is_active": [True, True, True, False],
            "dedup_hash": [f"H{n}" for n in range(150)],
            "posted_at": [
                None,
                *(
                    NOON + timedelta(hours=hours, microseconds=7)
                    for hours in (-9000, -12, -11, 900)
                ),
            ],
        }
        row |= {column: pick(pool) for column, pool in value_pools.items()}
        for offset in (1, 2, 7, 16, 21):
            changed_column = pick(list(value_pools))
            row = row | {
                changed_column: pick(value_pools[changed_column]),
                "snapshot_date": day(offset),
            }
            seen_at = NOON + timedelta(days=offset - 1, hours=-11)
            if pick(range(5)):
                snapshots.append(
                    row | {"first_seen_at": seen_at, "last_seen_at": seen_at}
                )
    return snapshots
