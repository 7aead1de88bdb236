"""Small synthetic test tables with many ties, nulls, duplicates and boundary values.

Values are sampled from short lists, so collisions that are rare in real data occur frequently.
"""

from __future__ import annotations

import datetime as dt
import random

# The last two sort in opposite orders by code point and by UTF-16 code unit.
NAMES = [
    "alpha",
    "Alpha",
    "alpha ",
    "",
    "a|b",
    'say "hi", ok',
    "é",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
]
CAMPAIGNS = ["spring", "Spring", "", "sale,now"]
VERTICALS = ["Tech", "Tech", "Home", "Beauty", "tech", ""]
DEVICES = ["Mobile", "Desktop", "mobile", ""]
CHANNELS = ["Email", "Social", "Paid Search", ""]
PRICES = ["0", "-10", "-25", "10", "25", "19.99", "250", "99999.00"]
RATES = ["0", "0.2", "0.5", "0.2345", "1.25", "-0.1"]

# (revenue, commission) pairs covering an ROI of exactly 1 and 4, zero commission, refunds and half-cent rounding.
AMOUNTS = [
    ("20", "10"),
    ("50", "10"),
    ("30", "0"),
    ("0", "0"),
    ("-40", "-10"),
    ("0", "7.005"),
    ("25.99", "5.254321"),
]

DAYS = [
    dt.date(2024, 12, 30),
    dt.date(2025, 3, 9),
    dt.date(2025, 3, 31),
    dt.date(2025, 4, 1),
    dt.date(2025, 7, 1),
]
DAYS += [dt.date(2025, 6, day) for day in range(20, 31)]

# Daylight saving time starts on the first of these dates.
VISIT_STARTS = [
    dt.datetime(2025, 3, 9, 1, 30),
    dt.datetime(2025, 3, 2, 1, 30),
    dt.datetime(2025, 7, 27, 23, 29, 30),
]
SECONDS_INTO_VISIT = [
    0,
    0,
    0,
    0.000001,
    29,
    30,
    60,
    60.000001,
    1860,
    3660,
    5460.000001,
    86_400,
    604_800,
]
DELAY_SECONDS = [0, 0, 2, 3_600, 86_400, 86_400.000001, -86_400, -86_401, 500_000]

HEADERS = [
    "click_id,user_id,timestamp,product_price,device_type,utm_source,utm_medium,utm_campaign",
    'utm_campaign,"utm_medium",utm_source,note,device_type,product_price,timestamp,session_id,click_id',
    "timestamp,product_price,device_type,utm_source,utm_medium,utm_campaign,product_asin",
    "click_id,timestamp,product_price,device_type,utm_source, utm_medium,utm_campaign",
]

# A mix of valid and deliberately malformed field values.
CSV_FIELDS = {
    "click_id": ["1", "2", "+3", "-4", "5.0", " 6", "x", "9223372036854775808", "NA"],
    "timestamp": ["2025-08-04 10:00:00"] * 5
    + [
        "2025-08-05T23:59:59.1234567Z",
        '"2025-08-06 00:30:00+05:30"',
        "2025-03-09 02:30:00",
        "null",
    ]
    + [
        "2025-02-30 00:00:00",
        "2025-08-04 24:00:00",
        "2025-08-04",
        "2025-08-04 10:00:00 ",
    ],
    "product_price": ["19.99"] * 5
    + [
        "-5",
        "+7.005",
        "9999999999.994",
        '"N/A"',
        "9999999999.995",
        "1e3",
        '"1,5"',
        ".5",
    ],
    "text": ["alpha"] * 12
    + ["Alpha", " x ", '"a,b"', '"12"" wide"', "a\\", '""', "#N/A N/A", "\U0001f600"]
    * 2
    + ['"x'],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all declared tables. Only the tables' id constraints are guaranteed to hold."""
    rng = random.Random(seed)

    def nullable_choice(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def skewed_choice(values):
        return values[0] if rng.random() < 0.4 else nullable_choice(values)

    def make_sale() -> dict[str, object]:
        revenue, commission = rng.choice(
            AMOUNTS * 8 + [("90000", "100"), ("700", "350")]
        )
        return {
            "campaign_id": skewed_choice(range(1, 34)),
            "date": nullable_choice(DAYS),
            "orders": nullable_choice([0, 0, 1, 2, 5, -1]),
            "revenue": nullable_choice([revenue]),
            "commission_paid": nullable_choice([commission]),
            "new_customer_flag": nullable_choice([True, False]),
        }

    def make_delivery() -> tuple:
        event_time = rng.choice(VISIT_STARTS) + dt.timedelta(
            seconds=rng.choice(SECONDS_INTO_VISIT)
        )
        user_index = skewed_choice(range(40))
        return (
            rng.randrange(-5, 500),
            (
                None
                if user_index is None
                else f"u{user_index}" if user_index > 9 else NAMES[user_index]
            ),
            skewed_choice(
                [
                    "stuck",
                    *(f"s{(user_index or 0) * 5 + offset}" for offset in range(7)),
                ]
            ),
            nullable_choice([event_time]),
            skewed_choice([f"p{i}" for i in range(25)]),
            nullable_choice(["audio", "garden", ""]),
            nullable_choice(PRICES),
            nullable_choice(DEVICES),
            skewed_choice([*NAMES, "newcomer"]),
            nullable_choice(CHANNELS),
            nullable_choice([*CAMPAIGNS, "brand new"]),
            nullable_choice(["https://a.example/x", "https://b.example", "not a link"]),
            nullable_choice([True, False, False]),
            nullable_choice(RATES),
            event_time + dt.timedelta(seconds=rng.choice(DELAY_SECONDS)),
        )

    def make_csv_lines(file_name: str, header: str, first_line: int = 1) -> list[tuple]:
        def make_record() -> str:
            return ",".join(
                rng.choice(CSV_FIELDS.get(column, CSV_FIELDS["text"]))
                for column in header.split(",")
            )

        lines = [
            header,
            *(make_record() for _ in range(60)),
            header,
            "",
            " ",
            make_record() + ",extra",
            "short",
            header,
        ]
        return [
            (file_name, line_number, line)
            for line_number, line in enumerate(lines + lines[1:3], first_line)
        ]

    deliveries = [make_delivery() for _ in range(600)]
    tied_deliveries = [
        (row[0], *row[1:split_at], *make_delivery()[split_at:-1], row[-1])
        for split_at, row in enumerate(deliveries[:13], 1)
    ]
    changes = [
        {
            "update_id": i,
            "change_type": rng.choice(
                ["insert", "insert", "update", "delete", "DELETE"]
            ),
            "conversion_id": rng.randrange(225, 275),
            "reported_at": dt.datetime(2025, 7, rng.randint(1, 3)),
            **make_sale(),
        }
        for i in range(120)
    ]
    return {
        "partners": [
            (
                i,
                nullable_choice(NAMES),
                nullable_choice(VERTICALS),
                nullable_choice(["Gold", ""]),
            )
            for i in range(1, 17)
        ],
        "campaigns": [
            (
                i,
                nullable_choice(range(1, 18)),
                nullable_choice(CAMPAIGNS),
                "Finance",
                nullable_choice(DAYS),
                nullable_choice(DAYS),
                nullable_choice("AABBb"),
            )
            for i in range(1, 32)
        ],
        "traffic": [
            (
                i,
                skewed_choice(range(1, 34)),
                nullable_choice(DAYS),
                nullable_choice(DEVICES),
                nullable_choice(CHANNELS),
            )
            + (
                nullable_choice([0, 5, 100, 2_000]),
                nullable_choice([0, 1, 5, 5, 40, -5]),
            )
            for i in range(1, 400)
        ],
        "conversions": [{"conversion_id": i, **make_sale()} for i in range(1, 250)],
        "conversion_updates": changes + changes[:15],
        "campaign_plans": [
            (
                i,
                nullable_choice([0, 9, 1_003, 50_001, -1_003]),
                nullable_choice(["0.0251", *RATES]),
                nullable_choice(["0.0437", *RATES]),
            )
            + (
                nullable_choice(PRICES),
                nullable_choice(RATES),
                nullable_choice(["0", "12.5", "25", "400"]),
            )
            for i in range(1, 34)
        ],
        "click_log": deliveries + deliveries[:20] + tied_deliveries,
        "trial_clicks": deliveries,
        "source_audits": [
            (i, name, dt.date(2025, 8, 10 + i), [True, False, None][i % 3])
            for i, name in enumerate([*NAMES, None, *NAMES[:4]])
        ],
        "click_export": [
            *make_csv_lines("plain.csv", HEADERS[0]),
            *make_csv_lines("_odd name+100%/a=b~é*.csv", HEADERS[1]),
            *make_csv_lines("", HEADERS[2]),
            *make_csv_lines("wrong_header.csv", HEADERS[3]),
            *make_csv_lines("lost_header.csv", HEADERS[0], first_line=2),
        ],
    }
