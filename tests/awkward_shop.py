"""A small shop whose logs are as awkward as their schemas allow.

All of it is made up for the tests, the deliberately corrupted times, lists and lines included.
Times lie on a coarse grid with offsets of one unit, so that many pairs of rows are tied or exactly
on, just inside or just outside a limit such as a minute, half an hour or a day.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from clickloom.sources.schemas import (
    ACTIONS,
    BLACKLIST,
    CITIES,
    CLICK_COUNTERS,
    CLICK_LOG,
    CONDITIONS,
    PRODUCTS,
    USERS,
)

# 10 March holds the hour that the test session's time zone skips.
DAYS = (
    "02-20",
    "02-28",
    "03-01",
    "03-10",
    "03-18",
    "03-19",
    "03-27",
    "03-31",
    "04-01",
    "04-07",
)

BAD_TIMES = (
    None,
    "",
    "2019-03-05",
    "2019-02-30 10:00:00",
    "2019-03-05T10:00:00",
    "2019/03/05 10:00:00",
    "2019-03-05 24:00:00",
    "2019-03-05 10:00:60",
    "2019-03-05 10:00:00\n",
    " 2019-03-05 10:00:00",
    "2019-3-5 10:00:00",
)
EDGE_CASE_ID_LISTS = ("", ",", "1,,2", "2,2,3,", " 3,3", "03", "x,é", "-1")
KEYWORDS = (
    "tea",
    "TEA",
    " green  Tea ",
    "thé",
    "THÉ vert",
    "茶",
    "",
    "  ",
    "a\tb",
    "tea " * 500,
)
EDGE_CASE_LINES = (
    None,
    "",
    " ",
    "1552910400000 North Oslo 1",
    "1552910400000 North Oslo 1 ",
    "1552910400000 North Oslo 1  7",
    "1552910400000\tNorth\tOslo\t1\t7",
    " 1552910400000 North Oslo 1 7",
    "soon North Oslo 1 7",
    "-5 North Oslo 1 7",
    "15529104000000 North Oslo 1 7",
    "999999999999999999 North Oslo 1 7",
    "１５５２９１０４０ North Oslo 1 7",
    "1552910400 North Oslo 2 7",
    "0 North Oslo 2 7",
    "9999999999999 North Oslo 2 7",
    "1552910400000    7",
    "1552910400000 华北 北京 03 7 extra fields",
    "1552910400000 a_b c 4_5 6",
    "1552910400000 a b_c 4 5_6",
)


def action(**fields) -> dict:
    """A page view, with ``fields`` changed."""
    no_click = {"click_category_id": -1, "click_product_id": -1}
    return {"user_id": 1, "page_id": 1, "city_id": 1, **no_click, **fields}


def millis_to_datetime(millis: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=millis)


def _random_id_list(rng: random.Random, highest: int) -> str:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_ID_LISTS)
    return ",".join(
        str(rng.randint(1, highest)) for _ in range(rng.choice((1, 1, 2, 3, 5)))
    )


def _random_action_fields(rng: random.Random) -> dict:
    click = {
        "click_category_id": rng.randint(1, 14),
        "click_product_id": rng.randint(-1, 45),
    }
    basket = rng.choice((None, "7", "7", "8,9", _random_id_list(rng, 12)))
    order = {"order_category_ids": _random_id_list(rng, 6), "order_product_ids": basket}
    payment = {"pay_category_ids": _random_id_list(rng, 6), "pay_product_ids": basket}
    search = {"search_keyword": rng.choice(KEYWORDS)}
    kinds = (
        click,
        order,
        payment,
        search,
        {},
        click | order,
        order | payment,
        payment | search,
    )
    return rng.choices(kinds, (50, 11, 11, 18, 6, 1, 1, 1))[0]


def _generate_session(
    rng: random.Random, session_id: str | None, user: int, length: int
) -> list[dict]:
    day = rng.choice(DAYS)
    clock = rng.choice(("00:00", "02:00", "23:30"))
    time = datetime.fromisoformat(f"2019-{day} {clock}")
    rows, page = [], 0
    for _ in range(length):
        page = page % 7 + 1 if rng.random() < 0.6 else rng.randint(1, 10)
        dates = (f"{time:%Y-%m-%d}", "2019-04-02", None, "2019-13-01")
        logged = rng.choices(dates, (30, 2, 1, 1))[0]
        row = action(
            date=logged,
            user_id=user if rng.random() < 0.99 else rng.randint(2, 60),
            session_id=session_id,
            page_id=page,
            action_time=str(time) if rng.random() < 0.96 else rng.choice(BAD_TIMES),
            city_id=rng.randint(-1, 6),
            **_random_action_fields(rng),
        )
        rows += [row] * rng.choices((1, 2, 5), (20, 2, 1))[0]
        time += timedelta(
            seconds=rng.choice((0, 0, 1, 1, 9, 59, 60, 61, 1799, 1800, 1801))
        )
    return rows


def _generate_actions(rng: random.Random) -> list[dict]:
    rows = []
    for number in range(110):
        rows += _generate_session(
            rng, f"s_{number}", rng.randint(2, 60), rng.choice((1, 2, 4, 9, 25))
        )
    for session_id in (None, None, "", "S_1", *["guest"] * 16):
        rows += _generate_session(rng, session_id, 1, 30)
    for size in (40, 40, 45, 50, 60):
        products = ",".join(map(str, range(1, size)))
        rows.append(
            action(order_category_ids="1,2,3,4,5,6,7", order_product_ids=products)
        )
    rng.shuffle(rows)
    return rows


def _generate_click_log(rng: random.Random) -> list[dict]:
    """Records in order of arrival. Their ids are not in that order."""
    hour = 3_600_000
    sent = []

    def midnight(day: str) -> int:
        return int(datetime.fromisoformat(f"2019-{day}T00:00Z").timestamp()) * 1000

    def click(millis: int, user: object, ad: object) -> None:
        place = rng.choice(
            ("North Oslo", "North Oslo", "North Bergen", "East Riga", "null null")
        )
        delays = (
            0,
            400,
            5000,
            5001,
            -600_000,
            2 * hour,
            26 * hour,
            72 * hour,
            72 * hour + 1,
        )
        for _ in range(rng.choices((1, 3), (15, 1))[0]):
            delay = rng.choices(delays, (30, 30, 2, 2, 1, 1, 1, 1, 1))[0]
            sent.append((millis + delay, f"{millis} {place} {user} {ad}"))

    for _ in range(700):
        offset = rng.choice((0, 2 * hour, 23 * hour)) + 60_000 * rng.choice(
            (0, 1, 5, 10, 30)
        )
        user = rng.choice((1, rng.randint(1, 60), rng.randint(1, 9)))
        millis = midnight(rng.choice(DAYS[4:])) + offset + rng.randint(-1, 1)
        click(millis, user, rng.randint(1, 12))
    bots = (
        (7, 1, "03-19", hour, 150),
        (7, 2, "03-19", 20 * hour, 130),
        (7, 2, "03-27", hour, 260),
        (8, 2, "03-27", -70_000, 130),
        (9, 3, "03-27", hour, 60),
        (11, 2, "03-19", hour, 30),
        (1, 12, "03-19", hour, 30),
        (12, 1, "03-31", hour, 140),
    )
    for user, ad, day, offset, clicks in bots:
        for second in range(clicks):
            click(midnight(day) + offset + 1000 * second, user, ad)
    sent += [(midnight("03-18") + 12 * hour, line) for line in EDGE_CASE_LINES * 2]

    ids = rng.sample(range(1_000_000), len(sent))
    records = sorted(
        (arrival, number, line) for (arrival, line), number in zip(sent, ids)
    )
    return [
        {"record_id": number, "received_at": millis_to_datetime(arrival), "value": line}
        for arrival, number, line in records
    ]


def _generate_conditions() -> list[dict]:
    readable = (
        {"targetPageFlow": "1,2,3,3,1,2"},
        {
            "startDate": "2019-03-01",
            "endDate": "2019-03-31",
            "targetPageFlow": " 1, 2 ,3",
        },
        {
            "startDate": " ",
            "endDate": "2019-03-01 00:00:00",
            "targetPageFlow": "2,3,99",
        },
        {"startDate": "2019-03-10 02:30:00", "endDate": None, "targetPageFlow": "4,5"},
        {"startDate": "2019-03-31 00:00:00", "endDate": "2019-03-31 00:00:00"},
        {"startDate": "2019-03-20", "endDate": "2019-03-05", "targetPageFlow": "1,2"},
        {"endDate": "2019-04", "targetPageFlow": "1,home,3"},
        {"startDate": "2019", "targetPageFlow": "4"},
    )
    params = [
        *map(json.dumps, readable),
        '{"startDate": "2019-',
        None,
        "[1]",
        "null",
        "{} {}",
    ]
    return [
        {"condition_id": number, "params": text}
        for number, text in enumerate(params, start=1)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """The rows of every input table."""
    rng = random.Random(seed)
    cities = (
        (1, "Oslo", "North"),
        (2, "Oslo", "East"),
        (3, None, "East"),
        (4, "Riga", None),
    )
    counters = {
        "2019-03-19_11_2": 80,
        "2019-03-17_5_5": 120,
        "2019-03-18_4_5_6": 7,
        "2019-03-27_9_3": 1,
        "not a key": 3,
    }
    return {
        ACTIONS: _generate_actions(rng),
        CLICK_LOG: _generate_click_log(rng),
        USERS: [
            {
                "user_id": user,
                "age": rng.choice((-3, 0, 1, 9, 10, 35, 119, 120)),
                "professional": rng.choice((None, "", "cook", "Cook", "unknown")),
                "gender": rng.choice((None, "f", "m")),
            }
            for user in (*range(1, 50), 700)
        ],
        PRODUCTS: [
            {
                "product_id": product,
                "product_name": rng.choice((None, "cup", 'a "mug",\nlarge')),
                "extend_info": rng.choice((None, "house")),
            }
            for product in (*range(1, 40), 900)
        ],
        CITIES: [dict(zip(("city_id", "city_name", "area"), city)) for city in cities],
        BLACKLIST: [{"user_id": user} for user in ("3", "12", "5 ", "closed")],
        CLICK_COUNTERS: [
            {"counter_key": key, "click_count": n} for key, n in counters.items()
        ],
        CONDITIONS: _generate_conditions(),
    }
