"""Small synthetic test tables with a high density of edge cases.

Values are drawn from short lists, so ties, duplicate keys, nulls and boundary times are common.
"""

import random
from datetime import date, datetime, timedelta

from orderlapse.sources import schemas
from tests.rows import calendar, change, header, item, landing

EDGE_TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:30:30",
        "2020-06-20 08:00:00",
        "2020-06-29 00:00:00",
        "2020-06-29 00:00:00.000001",
        "2021-03-14 01:59:59",
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00",
        "2022-01-31 23:59:58.999999",
        "2022-01-31 23:59:59",
        "2022-09-30 23:59:59",
        "2022-10-07 23:59:59.500",
        "2022-10-14 23:59:58.999999",
        "2022-10-14 23:59:59",
        "2022-10-20 10:00:00",
        "2022-11-14 23:59:59",
    )
]
DELAYS = [
    timedelta(0),
    timedelta(minutes=-3, seconds=-30),
    timedelta(minutes=5),
    timedelta(minutes=30),
    timedelta(minutes=44, seconds=1),
    timedelta(minutes=45),
    timedelta(hours=2),
    timedelta(days=-2),
    timedelta(days=3),
    timedelta(days=28),
]
# The misspelled and corrupted values below are synthetic test data.
STORES = ["9999", "9999", "9999", "9996", "9996", " 9999", "1001", "1002", "dc01"]
STATUSES = [
    "ItemCancelled",
    " ItemCancelled ",
    "ItemCancelled\t",
    "itemcancelled",
    "Shipped",
    None,
]
LONG_REMARK = "Cancelled é\n" * 400
REMARKS = [
    "Cancelled",
    "  Cancelled ",
    "\u00a0Cancelled",
    "cancelled",
    LONG_REMARK,
    "",
    None,
]
PRICES = ["0.00", "4.00", "4.00", "6.00", "19.99", "-4.00", "99999.99", None]
QUANTITIES = [1, 1, 1, 2, 0, -1, 2500, None]
BAD_TEXTS = [
    *(
        None,
        "",
        "  ",
        " 7 ",
        "-0",
        "007",
        "+2",
        "1e2",
        "2.0",
        "4.999",
        ".5",
        "7\n",
        "7\t",
        "２",
    ),
    *(
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "12345678901.0",
    ),
    *(
        "2021-02-29 10:00:00",
        "2020-02-29 23:59:59.5",
        "2021-03-14 02:30:00",
        "2021-03-14",
    ),
    *(
        "0000-01-01 00:00:00",
        "0001-01-01 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01 10:00:60",
    ),
    *("2021-01-01T10:00:00", "2021-01-01 10:00:00.1234567", "2021-01-01 10:00:00Z"),
]


def generate_edge_case_tables(seed=1, num_lines=1500):
    """Generate edge-case rows for every source table."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        if rng.random() < 0.35:
            return choice(EDGE_TIMES)
        return datetime(2020, 6, 1, 10, 0, 59) + timedelta(
            days=rng.randrange(0, 880, 3)
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_ids():
        malformed_id = choice(["", "w1", "W1 "])
        return {
            "shipment_id": f"S{rng.randrange(num_lines // 4)}",
            "external_order_id": choice(
                ["MANUAL", malformed_id, f"W{rng.randrange(num_lines)}"]
            ),
            "str_id": choice(STORES),
            "parent_shipment_id": choice(
                [
                    "0",
                    "0",
                    None,
                    None,
                    choice(["", "00", None]),
                    f"S{rng.randrange(num_lines // 4)}",
                ]
            ),
        }

    def random_line():
        ordered_at = random_timestamp()
        created_at = ordered_at + choice(DELAYS)
        return item(
            **random_ids(),
            line_id=rng.randrange(num_lines),
            unit_price=choice(PRICES),
            quantity=choice(QUANTITIES),
            order_date=maybe_null(ordered_at),
            do_created=maybe_null(created_at),
            do_cancelled=maybe_null(created_at + choice(DELAYS)),
            ship_status=choice(STATUSES),
            quantity_ready_to_collect=choice([1, 3, 0, -1, None]),
            modification_description=choice(REMARKS),
            loaded_at=choice(
                [created_at + choice(DELAYS), datetime(2022, 10, choice([1, 5, 8, 15]))]
            ),
        )

    def random_header():
        created_at = random_timestamp()
        packed_at = maybe_null(created_at + choice(DELAYS))
        return header(
            **random_ids(), do_created=maybe_null(created_at), do_packing=packed_at
        )

    def maybe_corrupt(day):
        column = choice(list(day))
        bad_date = day["calendar_date"] + timedelta(days=choice([-1, 7]))
        bad_value = bad_date if "date" in column else choice([0, 13, 54])
        return day | {column: choice([None, bad_value])} if rng.random() < 0.2 else day

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    calendar_rows = rng.sample(calendar(date(2022, 6, 6), weeks=20), 130)
    return {
        schemas.ITEMS: with_duplicates([random_line() for _ in range(num_lines)]),
        schemas.HEADERS: with_duplicates([random_header() for _ in range(num_lines)]),
        schemas.CHANGES: with_duplicates(
            [change(n, choice("IUUDd"), random_line()) for n in range(num_lines)]
        ),
        schemas.DELIVERED_CALENDAR: [
            maybe_corrupt(day) for day in with_duplicates(calendar_rows)
        ],
        schemas.LANDING: [
            *(
                landing(**{name: text})
                for name in schemas.LINE_COLUMNS
                for text in BAD_TEXTS
            ),
            *(
                landing(**dict.fromkeys(schemas.LINE_COLUMNS, text))
                for text in BAD_TEXTS
            ),
        ],
    }
