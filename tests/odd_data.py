"""A small shop full of ties, copies, hot keys and damage. Every row is made up for the tests, the corrupt ones too."""

from __future__ import annotations

import json
import random

from tests.support import (
    DAY,
    START_MS,
    make_action,
    ad_line,
    at,
    click,
    order,
    make_payment,
)

BAD_TIMES = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-03-10T10:00:00",
    "2025-03-10 24:00:00",
    "2025-3-10 10:00:00",
    "2025-03-10 10:00:00\n",
    " 2025-03-10 10:00:00",
    "2025-03-10 10:00:60",
    "2025-03-10 10:00:00.5",
]
BAD_LINES = [
    None,
    "",
    "   ",
    "1 a b c",
    "1 a b c   ",
    "x a b c d",
    " 1 a b c d",
    "1\ta\tb\tc\td",
    "-5 a b c d",
    "12345678901234 a b c d",
    "١٢ a b c d",
    "12\n a b c d",
]
BAD_DATES = [
    None,
    "",
    "20250310",
    "2025-03-11 ",
    "2025-03-30",
    "2025-03-03",
    "2025-03-12",
    "2025-03-29",
]
ID_LISTS = [
    "1",
    "1,2",
    "2,1",
    "1,2,3",
    "2,2,3",
    "",
    ",",
    "4,,7",
    "1, 2",
    "07,7",
    "x,10,2,",
    "900",
    "-1",
]
KEYWORDS = [
    "lamp",
    "Lamp ",
    " LAMP",
    "red  lamp",
    "",
    "  ",
    "\tlamp",
    "灯",
    "ÉCRAN",
    'a "b"\nc',
    "　灯",
]
PAGES = [1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 9, 10]
PLACES = [
    ("north", "ash"),
    ("north", "elm"),
    ("far_east", "oak"),
    ("far", "east_oak"),
    ("", ""),
    ("岚", "坞"),
]
LABELS = [None, "", " ", "F", "f ", "M", "Unknown", "ALL", "Pâtissier"]
TOP_ADS = [
    '{"1":5,"3":9,"10":5}',
    '[{"3":9},{"1":5}]',
    ' { "a\\"\\u00e9" : -4 } ',
    '{"7":9223372036854775807,"8":-9223372036854775808}',
    "{}",
    "[]",
    "",
    "7",
    '{"7":41,"1',
    '{"7":"many"}',
    '{"7":1.0}',
    '{"7":01}',
    '{"7":null}',
    '{"7":{"8":1}}',
    '{"7":9223372036854775808}',
    '{"7":1}x',
    '{"7":1,"7":2}',
    '[{"7":1},{"\\u0037":2}]',
    '[{"7":1,"8":2}]',
    '[{"7":1},{}]',
]
CONDITIONS = [
    ("", None, "1,2,3,2,3,3"),
    ("2025-03-11", "", "1,1,2, 3,4,05,6,"),
    (None, "2025-03-18", "3,2,1"),
    ("2025-03-10", "2025-03-11", "1,2,3,1"),
    ("2025-03-10", "2025-03-11", "2,2"),
    (2025, 2026, 7),
    ("2025-03-20", "2025-03-01", "1,2"),
]
USER_COUNTS = {
    "2025-03-10_10_2": 60,
    "2025-03-10_99_5": 500,
    "2025-03-10_3_anon_8": 98,
    "2025-02-30_1_1": 1,
    "2_1": 3,
    "": 2,
}
CITY_COUNTS = {
    "2025-03-10_far_east_oak_2": 2**40,
    "2025-03-10___2": 1,
    "2025-03-10_north_2": 4,
    "junk": 0,
}


def _random_action_fields(rng: random.Random) -> dict:
    id_lists = rng.choice(ID_LISTS), rng.choice([None, "1,2", "1,2", *ID_LISTS])
    click_fields = click(rng.choice([1, 2, 3, 10]), rng.choice([-1, *range(1, 10)]))
    return rng.choice(
        [
            click_fields,
            click_fields,
            order(*id_lists),
            make_payment(*id_lists),
            {"search_keyword": rng.choice(KEYWORDS)},
        ]
    )


def _generate_actions(rng: random.Random) -> list[dict]:
    sessions = [
        (f"s-{i}", rng.randrange(2, 14), rng.randrange(1, 12)) for i in range(40)
    ]
    rows = []
    for session_id, user_id, num_actions in [
        *sessions,
        ("hot", 1, 170),
        (None, 3, 8),
        ("", 4, 5),
        ("S-1", 2**40, 3),
    ]:
        seconds = rng.choice([0, DAY - 30, 8 * DAY, 14 * DAY - 20, 15 * DAY])
        for _ in range(num_actions):
            seconds += rng.choice(
                [0, 0, 1, 1, 9, 60, 61, 1800, 1801, rng.choice([5, DAY])]
            )
            row = make_action(
                session_id, seconds, rng.choice(PAGES), city_id=rng.randrange(1, 6)
            )
            row["user_id"] = user_id if rng.random() < 0.98 else rng.randrange(2, 20)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                row |= _random_action_fields(rng)
            if rng.random() < 0.06:
                row["action_time"] = rng.choice(BAD_TIMES)
            if rng.random() < 0.15:
                row["date"] = rng.choice(BAD_DATES)
            rows += [row] * rng.choice([1] * 12 + [2, 6])
    rows += [make_action("hot", 50, 3, **order("1,2", "1,2"))] * 40
    for start in range(0, 40, 10):
        rows.append(
            make_action(
                "bulk",
                start,
                5,
                **order("1", ",".join(map(str, range(start, start + 45)))),
            )
        )
    for action_time, extreme_id in [
        ("1969-12-31 23:59:59", -(2**63)),
        ("2999-12-31 23:59:59", 2**63 - 1),
    ]:
        rows.append(
            make_action(
                "extremes",
                0,
                extreme_id,
                action_time=action_time,
                user_id=extreme_id,
                **click(extreme_id, extreme_id),
            )
        )
    return rows


def _generate_ad_log(rng: random.Random) -> list[dict]:
    records = [(rng.uniform(0, 900), line) for line in BAD_LINES]
    bursts = [
        ("1", "2", 260, 0),
        ("2", "10", 99, 0),
        ("3", "2", 100, 50),
        ("4", "2", 130, DAY - 100),
    ]
    for user_id, ad_id, num_clicks, start in bursts:
        for _ in range(num_clicks):
            seconds = start + rng.randrange(200_000) / 1000
            records.append(
                (
                    seconds + rng.choice([0, 1, 7]),
                    ad_line(seconds, user_id, ad_id, *rng.choice(PLACES)),
                )
            )
    for _ in range(260):
        seconds = rng.choice([0, DAY - 30, 14 * DAY, 20 * DAY])
        seconds += rng.choice([0, 0, 9.999, 60, 1800, 1800.001, 3600, 5400])
        user_id = rng.choice(["1", "3", "5", "6", "7", "07", "anon_8", ""])
        ad_id = rng.choice(["2", "3", "07", 'q"%0A\n'])
        line = ad_line(seconds, user_id, ad_id, *rng.choice(PLACES)) + rng.choice(
            ["", "", "  ", " extra field"]
        )
        delay = rng.choice([0, 0, 60, 60.001, -30, 4199.999, 4200, DAY])
        records += [(seconds + delay, line)] * rng.choice([1, 1, 1, 3])
    records += [
        (5, "0 north ash 5 2"),
        (6, "0009 north ash 5  x"),
        (7, f"{START_MS * 5} north ash 5 2"),
    ]
    records.sort(key=lambda record: record[0])
    return [
        {
            "log_partition": rng.randrange(3),
            "log_offset": offset,
            "arrived_at": at(round(seconds, 3)),
            "line": line,
        }
        for offset, (seconds, line) in enumerate(records, start=2**33)
    ]


def _build_condition_rows() -> list[dict]:
    payloads = [
        json.dumps(dict(zip(("startDate", "endDate", "targetPageFlow"), values)))
        for values in CONDITIONS
    ]
    payloads += ["{}", None, "[]", '{"startDate": "2025', "{} x", "{'a': 1}", '"{}"']
    return [
        {"condition_name": f"c{i}", "params_json": payload}
        for i, payload in enumerate(payloads)
    ]


def _build_top_ads_rows() -> list[dict]:
    rows = [
        ("top3_ads_per_day:2025-03-09", f"area{i}", payload)
        for i, payload in enumerate(TOP_ADS)
    ]
    keys = [
        "top3_ads_per_day:2025-03-10",
        "top3_ads_per_day:2025-02-30",
        "top3_ads_per_day:2025-3-10",
        "2025-03-10",
    ]
    rows += [(key, "north", '{"99":1000}') for key in keys]
    return [dict(zip(("store_key", "area", "top_ads_json"), row)) for row in rows]


def _build_counter_rows(counts: dict[str, int]) -> list[dict]:
    return [{"counter_key": key, "click_count": count} for key, count in counts.items()]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of each table, keyed by table name. The ad log is in arrival order and actions are in random order."""
    rng = random.Random(seed)
    actions = _generate_actions(rng)
    rng.shuffle(actions)
    area_by_city = {1: "north", 2: "north", 3: "岚", 4: None}
    return {
        "user_visit_action": actions,
        "user_info": [
            {
                "user_id": user_id,
                "age": age,
                "gender": rng.choice(LABELS),
                "professional": rng.choice(LABELS),
            }
            for user_id, age in zip(
                [1, 2, 3, 4, 5, 7, 8, 99], [-1, 0, 1, 9, 25, 119, 120, 30]
            )
        ],
        "product_info": [
            {"product_id": product_id, "product_name": rng.choice(LABELS)}
            for product_id in (1, 2, 3, 7, 500)
        ],
        "city_info": [
            {"city_id": city_id, "area": area} for city_id, area in area_by_city.items()
        ],
        "report_conditions": _build_condition_rows(),
        "ads_log": _generate_ad_log(rng),
        "ad_blacklist": [{"user_id": user_id} for user_id in ("6", " 5", "nobody")],
        "stored_user_counts": _build_counter_rows(USER_COUNTS),
        "stored_city_counts": _build_counter_rows(CITY_COUNTS),
        "stored_top_ads": _build_top_ads_rows(),
    }
