"""Small edge-case tables with frequent ties, nulls, duplicates, boundary values and hot keys.

All rows are synthetic, including the malformed timestamps and CSV lines.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from visitloom.schemas import USER_HEADERS, VISIT_HEADERS
from visitloom.sources.tables import TABLE_SCHEMAS

START_DATE = datetime(2018, 5, 3)
USERS = [f"U{i}" for i in range(80, 125)] + ["u99", "U99 ", "", "W1"]
CLIENTS = [f"W{i}" for i in range(60)] + ["", "w1"]
PRODUCTS = [f"Product{i}" for i in range(95, 125)] + [
    "PRODUCT101",
    "SÉRIE1",
    "série1",
    " p",
    "a,b",
    "",
]
ACTIVITIES = [
    "pageload",
    "PAGELOAD",
    "pageload",
    "click",
    "CLICK",
    None,
    None,
    "click ",
    "",
]
OPERATING_SYSTEMS = ["Windows", "windows", "Android", "TÉLÉ OS", None, None, ""]
INVALID_TIMESTAMPS = [
    None,
    None,
    None,
    "",
    "unknown",
    "2018-02-30",
    "2018-05-10 24:00:00",
    "04:28:45",
    "²",
    "9" * 20,
]
SIGNUP_DATES = [
    "2017-03-01",
    " 2018-05-12T23:30:00+05:30",
    "2018-06-02 10:00:00.5",
    "2017-03-31",
    "0000-00-00",
    "x",
    None,
]
SEGMENTS = ["A", "B", "Trial, web", "", None]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 1, 29, 30, 60, 61, 600, 1439)
]
ARRIVAL_DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 1, 5, 23, 24, 25, -1, 22 * 24)
]


def write_tables(output_dir, **tables):
    """Write each table to ``output_dir`` and return that path. Tables are lists of dicts and default to empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    logs = [_random_hit(rng) for _ in range(1400)]
    burst_hit = logs[0] | {
        "web_client_id": "W0",
        "visit_datetime": "2018-05-22",
        "received_at": datetime(2018, 5, 22),
    }
    logs += [burst_hit] * 60
    logs += [
        row | {"received_at": row["received_at"] + rng.choice(ARRIVAL_DELAYS)}
        for row in rng.choices(logs, k=200)
    ]
    log_ids = rng.sample(range(-50, 5000), len(logs))
    resends = [
        _random_hit(rng)
        | {
            "resend_id": resend_id,
            "log_id": rng.choice([*log_ids[:40], *range(6000, 6030)]),
        }
        for resend_id in range(90)
    ]
    updates = [
        _random_user(rng)
        | {
            "update_id": update_id,
            "update_kind": rng.choice(
                ["upsert", "upsert", "upsert", "close", "close", "Close", None]
            ),
            "updated_at": _maybe_null(rng, START_DATE + timedelta(rng.randrange(35))),
        }
        for update_id in rng.sample(range(1000), 200)
    ]
    contacts = [
        {
            "contact_id": contact_id,
            "user_id": _random_skewed_key(rng, USERS),
            "sent_at": _maybe_null(
                rng, _random_timestamp(rng) + timedelta(rng.choice([0, 7]))
            ),
            "responded": rng.choice([0, 0, 0, 0, 0, 1, None, 2]),
        }
        for contact_id in range(300)
    ]
    return write_tables(
        output_dir,
        visitor_logs=[row | {"log_id": log_id} for row, log_id in zip(logs, log_ids)],
        user_accounts=[_random_user(rng) for _ in range(110)]
        + [{"user_id": "never seen"}],
        log_resends=resends + resends[:10],
        account_updates=updates + updates[:15],
        campaign_contacts=contacts,
        visit_csv_lines=_generate_csv_lines(
            rng, VISIT_HEADERS, lambda: _random_hit(rng)
        ),
        user_csv_lines=_generate_csv_lines(
            rng, USER_HEADERS, lambda: _random_user(rng)
        ),
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.05 else value


def _random_skewed_key(rng, values):
    """Return the first value (the hot key) with probability 1/3, null with 1/6, and a random value otherwise."""
    return rng.choice([values[0], values[0], None, *rng.choices(values, k=3)])


def _random_timestamp(rng):
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return START_DATE + timedelta(rng.randrange(33)) + rng.choice(TIME_OFFSETS) + jitter


def _random_timestamp_string(rng, timestamp):
    epoch_nanos = (timestamp - datetime(1970, 1, 1)) // timedelta(
        microseconds=1
    ) * 1000 + rng.choice([0, 999])
    iso_with_offset = (
        timestamp + timedelta(hours=5, minutes=30)
    ).isoformat() + "+05:30"
    return rng.choice(
        [
            str(timestamp),
            f" {timestamp.isoformat()}Z ",
            str(epoch_nanos),
            iso_with_offset,
            rng.choice(INVALID_TIMESTAMPS),
        ]
    )


def _random_hit(rng):
    event_time = _random_timestamp(rng)
    user_id = _random_skewed_key(rng, USERS)
    client_id = (
        CLIENTS[USERS.index(user_id)]
        if user_id is not None and rng.random() < 0.9
        else _random_skewed_key(rng, CLIENTS)
    )
    return {
        "web_client_id": client_id,
        "visit_datetime": _random_timestamp_string(rng, event_time),
        "product_id": _random_skewed_key(rng, PRODUCTS),
        "user_id": user_id,
        "activity": rng.choice(ACTIVITIES),
        "os": rng.choice(OPERATING_SYSTEMS),
        "browser": rng.choice(["Quill, Lite", "null", "back\\slash", None]),
        "city": rng.choice(["Östby", "  ", "#1", None]),
        "country": rng.choice(["Tolvenia", "tolvenia", None]),
        "received_at": event_time + rng.choice(ARRIVAL_DELAYS),
    }


def _random_user(rng):
    return {
        "user_id": _random_skewed_key(rng, USERS),
        "signup_date": rng.choice(SIGNUP_DATES),
        "segment": rng.choice(SEGMENTS),
    }


def _generate_csv_lines(rng, headers, make_row):
    """Generate CSV lines for standard, reversed, truncated, misnamed, blank and missing headers, plus a header-only file."""
    default_columns = list(headers)
    layouts = {
        "usual": default_columns,
        "reversed": default_columns[::-1],
        "narrow": default_columns[:-1],
    }
    layouts |= dict.fromkeys(["misnamed", "blank", "headless", "bare"], default_columns)
    lines = []
    for file_name, columns in layouts.items():
        header = ",".join(headers[column] for column in columns)
        if file_name != "headless":
            lines.append(
                (
                    file_name,
                    1,
                    {"misnamed": header.replace("UserID", "userid"), "blank": " "}.get(
                        file_name, header
                    ),
                )
            )
        for line_no in range(2, 2 if file_name == "bare" else 150):
            row = make_row()
            fields = [
                f'"{text}"' if "," in text else text
                for text in (row[column] or "" for column in columns)
            ]
            malformed_lines = [
                ",".join(fields[:2]),
                ",".join([*fields, "surplus"]),
                "",
                "  ",
                ",",
                None,
            ]
            lines.append(
                (
                    file_name,
                    line_no,
                    rng.choice([",".join(fields)] * 20 + malformed_lines),
                )
            )
    rng.shuffle(lines)
    return [dict(zip(["file_name", "line_no", "line_text"], line)) for line in lines]
