"""Generate a small input dataset consisting mostly of edge cases.

All data is synthetic, and many strings are deliberately malformed. The data is also skewed: one
study has a third of the versions, one run a third of the pages, and one document a third of the
records.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import (
    DataFolder,
    make_study_feed_row,
    compute_content_hash,
    make_api_page_row,
    run,
    study,
    make_raw_study_row,
)

KEYS = [f"NCT{number:02}" for number in range(40)] + [
    "",
    " NCT01",
    "nct02",
    "NCTÉ",
    "ncté",
]
NAMES = [
    "Asthma",
    "asthma",
    "Asthma ",
    "Café",
    "Cafe\u0301",
    "",
    'say "ah"\n',
    "😷",
    "\uffee",
    None,
]
DATES = [
    "2020-01-31",
    "2020-02-01",
    "2021-6-5",
    "2022/11/30",
    " 2023-03-01 ",
    "2024-02-29T10:00:00",
    "2019-12-31 23:59",
    "2023-02-29",
    "2021-03",
    "2021",
    "",
    "soon",
    2021,
    None,
]
COORDINATES = [
    (0, 0),
    (0.1, 0.1),
    ("0.3", "0.3"),
    (10, 179.9),
    (10, -179.9),
    (10.2, 180),
    (89.9, 0),
    (89.9, 180),
    (90, 45),
    (-45.0, 5e-05),
    (-45.4, 0),
    (-45.8, 0),
    (999, 0),
    (12.5, None),
]
WRONG_TYPE_VALUES = [None, "text", "", 7, [], {}]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    "oops",
    '{"protocolSection": {"identificationModule": {"nctId": "X"}',
]
# The date on which daylight saving time starts in the test session's time zone.
DST_TRANSITION = datetime(2025, 3, 9)


def write_input_tables(folder: DataFolder, seed: int = 7) -> str:
    rng = Random(seed)
    documents = [_make_document(rng, index) for index in range(330)]
    incoming_documents = documents[200:] + [documents[-1]] * 65
    return folder.add(
        raw_studies=_make_versions(rng, documents[:240]),
        ingest_runs=_make_runs(rng),
        api_pages=_with_duplicates(rng, _make_pages(rng, incoming_documents)),
        study_feed=_with_duplicates(rng, _make_deliveries(rng, incoming_documents)),
        known_values=[
            ("phase", "PHASE1"),
            ("phase", "NA"),
            ("overall_status", "COMPLETED"),
        ],
    )


def _make_document(rng: Random, index: int) -> dict:
    choice = rng.choice

    def make_list_or_invalid(make_item):
        if rng.random() < 0.15:
            return choice(WRONG_TYPE_VALUES)
        return [make_item() for _ in range(rng.randrange(5))]

    def maybe_corrupt(value):
        return value if rng.random() < 0.85 else choice(WRONG_TYPE_VALUES)

    def make_location():
        latitude, longitude = choice(COORDINATES)
        address_fields = {
            name: choice(NAMES[-5:]) for name in ("facility", "city", "country")
        }
        return maybe_corrupt(
            {
                **address_fields,
                "geoPoint": maybe_corrupt({"lat": latitude, "lon": longitude}),
            }
        )

    titles = [f"Title {rng.randrange(25)}", f" TITLE {rng.randrange(25)}", "", None]
    document = study(
        "NCT20000000" if index % 3 == 2 else choice([*KEYS, None, None, 17]),
        title=choice(titles),
        official_title=choice(titles),
        type=choice(["INTERVENTIONAL", "INTERVENTIONAL", "OBSERVATIONAL", None]),
        phases=make_list_or_invalid(
            lambda: choice(
                ["PHASE1", "PHASE3", "EARLY_PHASE1", "NA", "", "Unknown", None]
            )
        ),
        enrollment=choice(
            [0, 12, "40", 2.5, "-2.5", 1e2, 100_000, 100_001, 2**31 - 1, None]
        ),
        status=choice(
            [
                "COMPLETED",
                "COMPLETED",
                "RECRUITING",
                "TERMINATED",
                "completed",
                "",
                None,
            ]
        ),
        start=choice(DATES),
        end=choice(DATES),
        sponsor=choice(NAMES[-4:]),
        sponsor_class=choice(["INDUSTRY", True, None]),
        summary=choice(NAMES),
        conditions=make_list_or_invalid(
            lambda: choice([*NAMES, f"Rare {rng.randrange(30)}", 12.5])
        ),
        interventions=make_list_or_invalid(
            lambda: maybe_corrupt({"type": choice(NAMES), "name": choice(NAMES)})
        ),
        locations=make_list_or_invalid(make_location),
    )
    section = document["protocolSection"]
    if index % 3 != 2:
        section[choice(sorted(section))] = maybe_corrupt(section["designModule"])
    return {
        **document,
        "hasResults": choice([True, "null", {"a": [1]}, None]),
        "revision": index,
    }


def _make_versions(rng: Random, documents: list[dict]) -> list[tuple]:
    payloads_with_hashes = [
        (document, compute_content_hash(document)) for document in documents
    ]
    payloads_with_hashes += [
        (payload, f"foreign-{n}")
        for n, payload in enumerate(MALFORMED_PAYLOADS + documents[:4] * 3)
    ]
    ids = rng.sample(range(1, 1000), len(payloads_with_hashes))
    day_offsets = [-130, -129, -128, -121, -120, -37, -36, -1, 0, 22]
    return [
        make_raw_study_row(
            ids[index],
            "NCT20000000" if index % 3 == 2 else rng.choice(KEYS),
            document,
            DST_TRANSITION
            + timedelta(days=rng.choice(day_offsets), hours=rng.choice([0, 2.5, 23.9])),
            rng.choice(["api", "mirror"]),
            content_hash,
        )
        for index, (document, content_hash) in enumerate(payloads_with_hashes)
    ]


def _make_runs(rng: Random) -> list[tuple]:
    return [run(1, DST_TRANSITION + timedelta(hours=2.5))] + [
        run(
            run_id,
            DST_TRANSITION + timedelta(hours=rng.choice([0, 2.5, 30])),
            rng.choice(["api", "mirror"]),
            rng.choice([None, None, 0, 1, 4, 6]),
            rng.choice([None, None, None, 0, 2]),
        )
        for run_id in range(2, 30)
    ]


def _make_pages(rng: Random, documents: list[dict]) -> list[tuple]:
    pages = []
    for run_id in range(1, 33):
        for page_no in range(1, 41 if run_id == 1 else rng.randrange(1, 7)):
            records = rng.choices(
                [*documents, *WRONG_TYPE_VALUES], k=rng.randrange(1, 5)
            )
            fields = {
                "then": f"t{page_no + 1}",
                "asked": f"t{page_no}" if page_no > 1 else None,
            }
            if rng.random() < 0.35 and (run_id > 1 or page_no > 30):
                fields |= rng.choice(
                    [{"status": status} for status in (None, 399, 400, 503)]
                    + [
                        {"body": body}
                        for body in (None, *MALFORMED_PAYLOADS, "{}", '{"studies": 5}')
                    ]
                    + [{"then": token} for token in (None, "", "t2", f"t{page_no}")]
                    + [{"asked": token} for token in ("", "t2", "stray")]
                )
            elif run_id > 1 and rng.random() < 0.1:
                continue
            fetched_at = DST_TRANSITION + timedelta(minutes=15 * rng.randrange(-20, 30))
            latency_ms = rng.choice([None, 5, 5, *range(100, 120)])
            pages.append(
                make_api_page_row(
                    run_id,
                    page_no,
                    records,
                    when=fetched_at,
                    elapsed_ms=latency_ms,
                    **fields,
                )
            )
    return pages


def _make_deliveries(rng: Random, documents: list[dict]) -> list[tuple]:
    def serialize_with_random_format(document: dict) -> str:
        options = {name: rng.random() < 0.5 for name in ("sort_keys", "ensure_ascii")}
        return json.dumps(document, indent=rng.choice([None, 1]), **options)

    feed_rows = []
    for delivery_id in range(200):
        payload = serialize_with_random_format(rng.choice(documents))
        if rng.random() < 0.1:
            payload = rng.choice(
                [None, "{}", payload + "x", payload[:-1], *MALFORMED_PAYLOADS]
            )
        received_at = DST_TRANSITION + timedelta(
            hours=rng.choice([-900, 1, 2.5, 3.25, 600])
        )
        sent_at = rng.choice(
            [None, *(received_at - timedelta(minutes=m) for m in (0, 60, 61, 5000))]
        )
        key = rng.choice([None, None, None, "", "NCT01", "NEW"])
        feed_rows.append(
            make_study_feed_row(
                delivery_id, payload, key, rng.choice("ab"), sent_at, received_at
            )
        )
    return feed_rows


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, 10) + [rows[0]] * 5
    return rng.sample(rows, len(rows))
