"""Small edge-case tables covering nulls, ties, boundary values, duplicates and a hot key.

All names, card numbers, national IDs and malformed lines here are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

HEADER = ",trans_date_trans_time,cc_number,amt,category,gender,city,state,city_pop,job,dob,is_fraud"
HOT_KEY_CARD = "4111111111111111"

CARDS = [
    HOT_KEY_CARD,
    "5555555555554444",
    "2221000000000009",
    "2720990000000007",
    "2721000000000004",
    "378282246310005",
    "6011111111111117",
    "6445644564456445",
    "9999999999999999998",
    "000000000018",
    "0000000000000000",
    "4111111111111112",
    "41111111111111111115",
    "4111111111111111\n",
    "4111 1111 1111 1111",
    "-111111111111117",
    "４１１１１１１１１１１１１１１１",
    "n/a",
    "",
    None,
]

NATIONAL_IDS = [
    "44051401359",
    "93032703296",
    "02270803624",
    "00222900009",
    "00022900003",
    "99923100007",
    "00610100004",
    "90023012340",
    "00000000000",
    "00000000001",
    "11111111111",
    "2270803624",
    "222900009",
    "1234567",
    "44051401359\n",
    " 44051401359",
    "+4051401359",
    "8001011234X",
    "",
    None,
]

PLACES = [
    ("AA", "Springford"),
    ("AA", "Twin"),
    ("BB", "Springford"),
    ("BB", "Łęka"),
    ("bb", " ŁĘKA "),
    ("BB", "Leka"),
    ("AA", "Springford\t"),
    ("CC", "Dateline"),
    ("DD", "Nowhere"),
    ("ZZ", "Unlisted"),
    ("AA", None),
    (None, "Twin"),
    (None, None),
]

TIMES = [
    datetime(2019, 1, 31, 8),
    datetime(2019, 2, 28, 20),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 11, 3, 1, 30),
    datetime(2019, 12, 31, 23, 59, 59, 999_999),
    datetime(2020, 1, 1),
    datetime(2020, 2, 29, 12),
    datetime(2020, 3, 8, 1, 45),
    datetime(2020, 12, 31, 23, 59, 59, 999_999),
    datetime(2021, 1, 1),
    datetime(1969, 12, 31, 23, 50),
]

TEXTS = [
    "Ann Lee",
    "  padded  ",
    'said "so", twice',
    "back\\slash\\",
    "two\nlines",
    "old\r\nstyle\r",
    "#hash",
    "\ufeffmarked",
    "e\u0301 \U00020bb7",
    "null",
    "\\N",
    '""',
    "x" * 5000,
    "",
    None,
]

TOWNS = [
    "South Pamela",
    "south pamela",
    "South Pamela ",
    "007",
    "7",
    "A/B=C%20:D",
    "{odd}[1]*?\\",
    "a+b #1",
    "..",
    "_hidden",
    "Łęka",
    "two\nlines",
    "__HIVE_DEFAULT_PARTITION__",
    "~tilde",
    "Long " * 100,
    " ",
    "",
    None,
]

BIRTH_DATES = [
    "1990-05-17",
    "1985-05-01",
    "2000-02-29",
    "1500-02-01",
    "1900-02-29",
    "0000-01-01",
    "1990-5-17",
    "1990-05-17 ",
    "1990-05-17\n",
    "unknown",
    "",
    None,
]


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "card_transactions": _make_payments(rng),
        "transaction_lines": _make_transaction_lines(),
        "cities": _make_cities(rng),
        "state_shares": _make_state_shares(),
        "roadworks": _make_roadworks(rng),
        "identities": _make_identities(rng),
        "people": _make_people(rng),
        "person_files": _make_person_files(rng),
    }


def _make_payments(rng):
    rows = []
    for txn_id in rng.sample(range(-5, 1000), 500):
        state, city = rng.choice(PLACES[:1] * 6 + PLACES)
        minutes = rng.choice([0, 0, 0, 10, 30, 60, 61, 90, 1440])
        rows.append(
            {
                "txn_id": txn_id,
                "ts": rng.choice(
                    [None, *(time + timedelta(minutes=minutes) for time in TIMES)]
                ),
                "cc_number": rng.choice([HOT_KEY_CARD] * 10 + CARDS),
                "amt": rng.choice(
                    [None, 0.0, -12.5, 10.0, 10.0, rng.randrange(10_000) / 100]
                ),
                "category": rng.choice(
                    ["fuel", "fuel", "Fuel", "fuel ", "dining", "", None]
                ),
                "gender": rng.choice(["F", "F", "M", "M", "f", "M ", None]),
                "city": city,
                "state": state,
                "city_pop": rng.choice([None, 0, 100, 200, 2**31 - 1]),
                "job": rng.choice(["Baker", "Baker", 'Clerk, "acting"', "baker", None]),
                "dob": rng.choice(
                    [
                        None,
                        date(1944, 5, 14),
                        date(1999, 12, 31),
                        date(2000, 2, 29),
                        date(2100, 1, 1),
                    ]
                ),
                "is_fraud": rng.choice([False, False, False, True, None]),
            }
        )
    outlier = {**rows[0], "txn_id": 2**40, "amt": 1e6, "job": "Baker", "is_fraud": True}
    verified_holder = {
        "cc_number": "5105105105105100",
        "dob": date(1944, 5, 14),
        "gender": "M",
    }
    return [
        *rows,
        *rows[:20],
        *[rows[30]] * 60,
        *[outlier] * 2,
        *(
            {"txn_id": 2000 + n, "job": "Steady", "amt": 0.1, **verified_holder}
            for n in range(3)
        ),
        {
            "txn_id": 2010,
            "job": "Alone",
            "amt": 5.0,
            "state": "CC",
            "city": "Pole",
            "city_pop": 3,
        },
        {"txn_id": 2011, "job": "Unpaid", "category": "free", "cc_number": "undated"},
        {"txn_id": 2012},
    ]


def _make_transaction_lines():
    valid_fields = "1,2020-07-01 10:00:00,0041,9.99,fuel,F,Twin,AA,100,Baker,1990-05-17,false".split(
        ","
    )

    def make_line(txn_id, field_index, value):
        fields = [str(txn_id), *valid_fields[1:]]
        fields[field_index] = value
        return ",".join(fields)

    variants = {
        0: [
            "",
            '""',
            "007",
            "-3",
            '"12"',
            "+5",
            " 5",
            "1.0",
            str(2**63 - 1),
            str(2**63),
            "５",
        ],
        1: [
            "",
            "2020-03-08 02:30:00",
            "2020-02-30 10:00:00",
            "2020-07-01 24:00:00",
            "2020-07-01",
        ],
        3: ["", "-0.5", "12", "1e3", ".5", "5.", '"1,5"', "$4", "NaN", "1" * 30],
        8: ["", "-1", str(2**31 - 1), str(2**31), "1.0"],
        9: [
            '"a, ""b"""',
            '""',
            '""""',
            " a ",
            'a"b',
            '"a"b',
            '"open',
            ' "a"',
            "a\\",
            '"' + "x," * 9000 + '"',
        ],
        10: ["", "2000-02-29", "1900-02-29", "1990-5-17", "17.05.1990"],
        11: ["", "true", "True", "pending", "false,extra"],
    }
    files = {
        f"field {field_index} variant {variant_index}.csv": [
            HEADER,
            make_line(field_index * 20 + variant_index, field_index, value),
            make_line(990 + field_index * 20 + variant_index, field_index, value),
        ]
        for field_index, values in variants.items()
        for variant_index, value in enumerate(values)
    }
    files["mixed.csv"] = [
        make_line(5, 3, "1"),
        make_line(5, 3, "2.5"),
        make_line(5, 3, "oops"),
        "6" + "," * 11,
    ]
    files["wide.csv"] = [
        make_line(2**40, 1, "2020-07-01"),
        make_line(8, 3, "1"),
        make_line(8, 3, "1"),
    ]
    files["empty.csv"] = [HEADER, "", " ", ",", "7,2020-07-01 10:0"]
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return [
        {"line_id": n, "file_name": name, "line": line}
        for n, (name, line) in enumerate(lines)
    ]


def _make_cities(rng):
    columns = ("city", "state_id", "state_name", "lat", "lng", "population")
    edge_cases = [
        ("Springford", "AA", "Alpha", 40.0, -100.0, 100),
        ("Twin", "AA", "Alpha", 10.0, 21.0, 100),
        ("Twin", "AA", "Alpha", 10.0, 19.0, 200),
        ("Springford", "BB", "Beta", 40.0, -100.0, 2**31 - 1),
        ("Łęka", "BB", "Beta", 40.1, -100.1, 2**31 - 1),
        ("Dateline", "CC", "Gamma", 0.0, -179.9, None),
        ("Westward", "CC", "gamma", 0.0, 179.0, 0),
        ("Pole", "CC", "Gamma ", 90.0, 0.0, 3),
        ("Nowhere", "DD", "Delta", None, -90.0, 0),
        ("Swapped", "DD", "Ünknown", -100.0, 40.0, None),
        (None, None, None, 41.0, -99.0, 7),
    ]
    villages = [
        (
            f"Village {n}",
            "EE",
            "Epsilon",
            rng.uniform(39, 41),
            rng.uniform(-101, -99),
            n,
        )
        for n in range(80)
    ]
    return [
        {"city_id": n, **dict(zip(columns, row))}
        for n, row in enumerate(edge_cases + villages)
    ]


def _make_state_shares():
    columns = ("state", "white", "black", "indian", "asian", "hawaiian", "other")
    rows = [
        ("Alpha", 0.5, 0.12345, 0.12355, 0.00123, None, 12.5),
        ("Beta", 0.9, 0.9, 0.0, None, None, 0.00125),
        ("Gamma", 0.2, 0.2, 0.2, 0.2, 0.1, 0.1),
        ("Delta", 1.0, 0.0, 0.0, 0.0, None, -0.25),
        ("EPSILON", 0.2, 0.2, 0.2, 0.2, 0.1, 0.1),
    ]
    return [dict(zip(columns, row)) for row in rows]


def _make_roadworks(rng):
    points = [
        (40.0, -100.0),
        (10.0, 20.0),
        (0.0, 179.9),
        (0.0, 180.0),
        (0.0, -180.0),
        (0.0, 0.0),
        (-0.01, -0.01),
        (89.9, 120.0),
        (-90.0, 0.0),
        (-100.0, 40.0),
        (40.0, 3e9),
        (None, -100.0),
    ]
    rows = []
    for work_id in rng.sample(range(-5, 1000), 400):
        state, city = rng.choice(PLACES[:1] * 6 + PLACES)
        nearby_point = (rng.uniform(39.7, 40.3), rng.uniform(-100.3, -99.7))
        lat, lng = rng.choice(points + [nearby_point] * 10)
        rows.append(
            {
                "work_id": work_id,
                "start_time": rng.choice([None, *TIMES]),
                "end_time": rng.choice([None, datetime(2099, 12, 31), *TIMES[4:]]),
                "start_lat": lat,
                "start_lng": lng,
                "end_lat": rng.choice([None, 41.9, -0.4]),
                "end_lng": rng.choice([None, -87.9, 2147483647.5, -2147483649.0]),
                "distance_mi": rng.choice(
                    [None, -1.0, -0.5, 0.0, 0.5, 2.5, 5.5, 1000.0, 1e15]
                ),
                "city": city,
                "state": state,
                "description": rng.choice(TEXTS),
            }
        )
    return rows


def _make_identities(rng):
    pairs = [(card, rng.choice(NATIONAL_IDS)) for card in CARDS * 2]
    pairs += [(None, national_id) for national_id in NATIONAL_IDS]
    pairs += [(HOT_KEY_CARD, "44051401359")] * 30 + [
        ("5105105105105100", "44051401359")
    ]
    pairs += [
        (f"{7 * 10**12 + n // 2}", f"{7 * 10**10 + (n + 1) // 2}") for n in range(150)
    ]
    rng.shuffle(pairs)
    return [
        {"identity_id": n, "cc_number": card, "national_id": national_id}
        for n, (card, national_id) in enumerate(pairs, -3)
    ]


def _make_people(rng):
    return [
        {
            "person_id": person_id,
            "name": rng.choice(TEXTS),
            "address": rng.choice(TEXTS),
            "birth_date": rng.choice(BIRTH_DATES),
            "phone": rng.choice(["001.555.0100", "0012", "", None]),
            "city": city,
        }
        for person_id, city in enumerate(["Emptied", *TOWNS * 4])
    ]


def _make_person_files(rng):
    bodies = ['{"imie": "Moves Away", "miasto": "Newtown"}']
    for city in TOWNS * 2 + ["South Pamela"] * 30:
        record = {
            "imie": rng.choice(TEXTS),
            "miasto": city,
            "data": rng.choice(BIRTH_DATES),
        }
        bodies.append(json.dumps(record, ensure_ascii=rng.random() < 0.5))
    bodies[5:5] = [
        "{}",
        ' {"miasto": "South Pamela"}\n',
        '{"mi\\u0061sto": "South\\u0020Pamela", "data": 19900517, "imie": true}',
        '{"Miasto": "South Pamela", "dawniej": {"miasto": "South Pamela"}, "": 1.5}',
        '{"imie": ["A", "B"], "adres": {"z": 1, "a": null}, "nr_telefonu": 5550100, "miasto": 7}',
        '{"miasto": "South Pamela"',
        '{"miasto": "South Pamela"} trailing',
        '{"miasto": "South Pamela"}]',
        '{"miasto": "South Pamela"}, {"imie": "Second"}',
        '{"miasto": "South Pamela"}{"imie": "Second"}',
        "{'miasto': 'South Pamela'}",
        '[{"miasto": "South Pamela"}]',
        '"text"',
        "null",
        "12",
        " ",
        "",
        None,
    ]
    return [{"person_id": 2 * n, "body": body} for n, body in enumerate(bodies)]
