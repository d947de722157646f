"""Generator for a small synthetic test dataset with many ties, nulls and malformed values."""

import csv
import io
import json
import random
from pathlib import Path

from ladderlake.schema import SOURCE_COLUMNS, YEARS
from tests.support import day, write_inputs

_LONG_NAME = "Very " * 40 + "Long"
_COMMON_NAMES = [
    "Aland",
    "Borea",
    "Cresta",
    'Dun "Old", Isle',
    "Élan",
    "Fjord & Fell",
    "",
    "\U0001d538land",
    "Ａland",
]
_RARE_NAMES = [
    *[
        "aland",
        "ALAND",
        "Aland\t",
        "Aland ",
        "Élan",
        "Fjord and  Fell",
        "Alan",
        "Alands",
        "Boreo",
        "Broea",
    ],
    *[
        "X",
        "Y",
        "XY",
        _LONG_NAME,
        _LONG_NAME + "s",
        _LONG_NAME[:64] + _LONG_NAME[65:],
        _LONG_NAME[:63] + "x" + _LONG_NAME[63:],
        None,
    ],
]
_ALIASES = {
    "Old Aland": "Aland",
    "Older Aland": "Old Aland",
    "Oldest Aland": "Older Aland",
    "Borea": "Borea",
    "Into Loop": "Loop B",
    "Loop A": "Loop B",
    "Loop B": "Loop C",
    "Loop C": "Loop A",
    "Padded": " Cresta ",
    "Never Used": "Cresta",
}
_NAMES = (
    _COMMON_NAMES * 10
    + [f"  {name} " for name in _COMMON_NAMES]
    + _RARE_NAMES
    + list(_ALIASES)[:-1] * 2
)
_RANKS = [
    *map(str, [1, 2, 2, 3, 5, 5, 6, 10, 10, 11, 12, 40] * 3),
    "2.0",
    "10.9",
    " 7\t",
    "+3",
    "1e1",
    "2147483647",
]
_BAD_RANKS = ["0", "0.7", "-1", "=2", "2nd", "2147483648", "1e20", "NaN", "", None]
_NUMBERS = [
    *["5.5"] * 3,
    "0.5005",
    "1.0015",
    "-0.0005",
    "7.123456",
    "5.3E+00",
    "+.4",
    "6.",
    " 4.25 ",
    "0",
    "912.5",
]
_BAD_NUMBERS = [
    "N/A",
    "NaN",
    "inf",
    "-Infinity",
    "1,5",
    "1.5d",
    "0x10",
    "٥",
    "1e999",
    "5 ",
    " ",
    "",
    None,
]
_REGIONS = ["North", "North ", "South", "Far, East", "", "  ", None]
_INSIGHTS = [
    "Scores are flat.",
    "scores  are\tflat. ",
    "The group {A, B} moves together.",
    "ÉLAN leads.",
    "",
    None,
    12,
]
_MALFORMED_ANSWERS = [
    *[
        None,
        "",
        "I cannot help with that.",
        "} no {",
        '{"important_countries": ["Aland", "Bor',
        "{'reasoning': 'x'}",
    ],
    *[
        '{"key_insights": ["a",]}',
        '{"a": 1} {"b": 2}',
        '{"a": 1}, {"b": 2}',
        '{"a": 1}] {"b": 2}',
        '{"a": NaN}',
    ],
    *[
        "{}",
        '{"important_countries": "Aland"}',
        '{"Important_Countries": ["Aland"], "reasoning": null}',
    ],
    *[
        '{"important_countries": null, "key_insights": {"a": 1}}',
        '{"reasoning": "line\nbreak"}',
        '{"a": 01}',
    ],
]


def _random_report_values(rng: random.Random) -> list[str | None]:
    numbers = rng.choices(_NUMBERS * 4 + _BAD_NUMBERS, k=7)
    return [rng.choice(_NAMES), rng.choice(_RANKS + _BAD_RANKS), *numbers]


def _random_file_content(rng: random.Random, year: int) -> str:
    source_columns = SOURCE_COLUMNS[year].values()
    column_variants = [
        rng.choice([name, name.upper(), name.replace("_", rng.choice(" ."))])
        for name in source_columns
    ]
    header = column_variants + rng.choice(
        [
            [],
            [],
            ["Notes, free (text)"],
            ["a`b;c=d", ""],
            ["", ""],
            ["GENEROSITY"],
            ["()"],
        ]
    )
    column_order = rng.sample(range(len(header)), len(header) - (rng.random() < 0.1))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    buffer.write(rng.choice(["", "", "﻿", "﻿ \t\r\n\n"]))
    writer.writerow(header[index] for index in column_order)
    for _ in range(rng.choice([0, 1, 8, 20])):
        values = [
            *_random_report_values(rng),
            rng.choice(["7", "4294967296", None]),
            "x",
        ]
        writer.writerow(
            [*(values[index] for index in column_order), "surplus"][
                : rng.choice([5, *[len(column_order)] * 8, 99])
            ]
        )
        buffer.write(rng.choice(["", "", "", " \t\n", "\r\n"]))
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _random_deliveries(rng: random.Random) -> list[tuple]:
    files = [
        (f"{year}.csv", _random_file_content(rng, year))
        for year in rng.choices([2015, 2017, 2018, 2019], k=50)
    ]
    files += files[:3]
    files += [
        (name, files[0][1])
        for name in (
            "2020.csv",
            "2019.CSV",
            "2019.csv\n",
            "../a/_b*.csv.gz",
            "",
            "n" * 300,
        )
    ]
    files += [
        ("2016.csv", content) for content in ("", "﻿", " \n\t\r\n", "Just a note")
    ]
    file_ids = rng.sample(range(-5, 10**12), len(files))
    return [
        (file_id, name, day(rng.randrange(6)), content)
        for file_id, (name, content) in zip(file_ids, files)
    ]


def _random_answer(rng: random.Random) -> str:
    answer = {
        "important_countries": rng.choices(
            [*_NAMES, "Nowhere", 7], k=rng.choice([0, 1, 6, 18, 90])
        ),
        "key_insights": rng.choices(_INSIGHTS, k=rng.choice([0, 2, 5, 5])),
        "reasoning": 'Chosen "freely" {sic}',
    }
    text = json.dumps(
        answer, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2])
    )
    return rng.choice(
        [text, f"```json\n{text}\n```", f"Here it is: {text} Anything else?"]
    )


def _random_responses(rng: random.Random) -> list[tuple]:
    texts = [_random_answer(rng) for _ in range(50)] + _MALFORMED_ANSWERS
    models = ["big", "big", "big", "Big", "small/v2", ""]
    responses = [
        (index, rng.choice(models), day(rng.randrange(12) / 3), text)
        for index, text in enumerate(texts)
    ]
    responses_without_valid_picks = [
        (998, "mute", day(1), None),
        (999, "vague", day(1), '{"important_countries": ["Nowhere"]}'),
    ]
    return [*responses, *responses[::7], *responses_without_valid_picks]


def _random_exchanges(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    bodies = [
        json.dumps({"choices": [{"message": {"content": content}}]})
        for content in ("{}", "", "a\n", 7, None)
    ]
    bodies += [
        bodies[0][:-1],
        bodies[0][:-1] + ",}",
        bodies[0] * 2,
        '{"choices": []}',
        "<html>",
        "",
        None,
    ]
    requests = [
        (index, rng.choice("mM"), day(index), f"prompt {rng.randrange(40)}")
        for index in range(120)
    ]
    recordings = [
        (
            index,
            rng.choice("mM"),
            f"prompt {rng.randrange(40)}",
            rng.choice([900, 900, 901]),
            day(rng.randrange(2)),
        )
        + (
            rng.choice([5, 5, 120_000, 120_001]),
            rng.choice([200, 200, 200, 201, 429, None]),
            rng.choice(bodies),
        )
        for index in range(200)
    ]
    return requests, recordings


def write(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    reports = [
        (year, *_random_report_values(rng), rng.choice(_REGIONS))
        for year in YEARS
        for _ in range(90)
    ]
    deliveries = _random_deliveries(rng)
    responses = _random_responses(rng)
    reports = [
        (*report, *rng.choices(_NUMBERS * 2 + _BAD_NUMBERS, k=4)) for report in reports
    ]
    return write_inputs(
        folder,
        reports + reports[::9],
        _ALIASES,
        deliveries,
        responses,
        *_random_exchanges(rng),
    )
