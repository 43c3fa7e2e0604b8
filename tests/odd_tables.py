"""Small input tables covering dirty data and edge cases. All data, including the corrupted text, is synthetic."""

import math
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quillcast.network.shape import DEFAULT_SHAPE, init_weights
from quillcast.schemas import MEASURES, TABLES, WEEKLY_FEATURES

START = datetime(2024, 3, 1, 22, 30, tzinfo=timezone.utc)
WORDS = [
    "Why",
    "why",
    "is",
    "the",
    "sky",
    "blue",
    "it's",
    "so",
    "a",
    "b",
    "42",
    "NaN",
    "rude",
    "nasty",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ". ",
    "? . ? ",
    "???",
    "n/a",
    "a - b",
    "a.  b",
    "a. ? b",
    "A. B. C. D. sky",
    "and/or  it's / so",
    "end.\nNext\r\nline\rmore\ttab",
    "café 3.5 it’s 😀 Key",
    '  "quoted", with \\ and trailing\\',
    "zzz yyy. xxx",
    "the THE The",
    "Why is the sky blue?",
    "Why is the sky blue?",
    *(
        " ".join(WORDS[index % 5 + index % 3] for index in range(length))
        for length in (35, 36, 37, 38, 40, 41, 90)
    ),
]


def build_tables(n_questions: int = 160) -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    features, labels = _make_weather_panel(rng)
    questions = _make_questions(rng, "q", n_questions)
    return {
        "weekly_features": features,
        "weekly_labels": labels,
        "weekly_test_features": _make_test_weather(rng),
        "questions": questions,
        "test_questions": [row[:2] for row in _make_questions(rng, "t", 12)]
        + [questions[-1][:2]],
        "vector_lines": _make_vector_lines(rng),
        "model_weights": _make_checkpoints(rng),
        "step_scores": _make_scores(rng, [row[0] for row in questions[:40]] + ["gone"]),
        "csv_files": _make_deliveries(),
        "stop_words": [
            ("THE",),
            ("the",),
            ("is ",),
            (None,),
            ("It's",),
            ("sKy",),
            ("so",),
        ],
    }


def to_table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TABLES[name].names, row)) for row in rows],
        to_arrow_schema(TABLES[name]),
    )


def write(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_weather_row(
    rng: np.random.Generator, city: str, year: int, week: int, station: int
) -> tuple:
    values = (
        20 + np.arange(16) + rng.normal() * np.linspace(0, 5, 16) + rng.normal(size=16)
    )
    values = dict(zip(MEASURES, values.round(2).tolist()))
    if city != "twins" and rng.random() < 0.4:
        values[rng.choice(MEASURES)] = [None, math.nan, math.inf, -math.inf][
            rng.integers(4)
        ]
    if city == "flat":
        values |= {"ndvi_ne": None, "ndvi_nw": 0.1 if week % 7 else None}
    if city == "twins":
        values["reanalysis_avg_temp_k"] = values["station_avg_temp_c"] + 273.15
    month = min(12, 1 + week // 4)
    malformed_dates = [
        None,
        "",
        f"{year}/{month}/01",
        f"{year}-{month}",
        f"01-{month + 20}-{year}",
        f"{year}-123-4",
        "1-2\n",
    ]
    date = malformed_dates[week % 7] if rng.random() < 0.15 else f"{year}-{month:02}-01"
    return city, year, week, date, 7_000_000_000 + station, *values.values()


def _make_weather_panel(rng: np.random.Generator) -> tuple[list[tuple], list[tuple]]:
    """Generate weekly feature and label rows.

    'sj' is large and skewed towards one week; 'twins' has two collinear measures; the other cities are degenerate.
    """
    features, labels = [], []
    for city, n_weeks, n_stations in [
        ("sj", 130, 2),
        ("flat", 110, 1),
        ("twins", 70, 1),
        ("zero", 60, 1),
        ("SJ", 3, 1),
    ]:
        for index in range(n_weeks):
            year, week = 2015 + index // 52, 1 + index % 52
            rows = [
                _make_weather_row(rng, city, year, week, station)
                for station in range(n_stations)
            ]
            features += rows if index % 17 != 5 else []
            total_cases = (
                0
                if city == "zero"
                else int(
                    rng.poisson(math.exp(2 + 0.1 * (rows[0][1] - 2015) + week / 52))
                )
            )
            labels.append((city, year, week, total_cases))
    features += [
        _make_weather_row(rng, "sj", 2015, 2, station) for station in range(40)
    ] + [features[2]] * 60
    features += [
        _make_weather_row(rng, "no labels", 2015, 1, 0),
        _make_weather_row(rng, "sj ", 2015, 1, 0),
    ]
    labels += [
        labels[0],
        ("sj", 2015, 2, 900),
        ("sj", 2015, 3, None),
        ("sj", 2015, 4, -1),
        ("no weather", 2015, 1, 4),
    ]
    return features, labels + [("no counts", 2015, 1, None)]


def _make_test_weather(rng: np.random.Generator) -> list[tuple]:
    cities = ("sj", "flat", "zero", "new")
    rows = [
        _make_weather_row(rng, city, 2019 + week % 2, week, station)
        for city in cities
        for week in range(1, 9)
        for station in (0, 1)
    ]
    return [*rows, rows[0], ("twins", 2019, 1, None, 1, *[None] * 16)]


def _make_questions(rng: np.random.Generator, prefix: str, count: int) -> list[tuple]:
    rows = [
        (f"00{prefix}{index}", text, index % 2)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    for index in range(count):
        is_positive = index % 4 == 0
        sentences = [
            " ".join(rng.choice(WORDS[:-2] + ["odd"], rng.integers(1, 9)))
            for _ in range(1 + index % 4)
        ]
        rows.append(
            (
                f"{prefix}{index}",
                ("rude nasty " if is_positive else "") + "? ".join(sentences),
                int(is_positive),
            )
        )
    return [*rows, (f"{prefix}￿", "Why so", None), (f"{prefix}😀", "odd odd sky", 2)]


def _make_vector_lines(rng: np.random.Generator) -> list[tuple]:
    def make_line(token: str, *leading_values: str, dim: int = 300) -> str:
        return " ".join(
            [
                token,
                *leading_values,
                *(f"{x:.4f}" for x in rng.normal(0, 0.4, dim - len(leading_values))),
            ]
        )

    valid = [
        *map(make_line, WORDS),
        make_line("sky"),
        make_line('"'),
        make_line("a b"),
        make_line("end", "1e-3", "+2.5E+0", ".5", "3."),
    ]
    invalid = [
        "",
        make_line("blue", dim=299),
        make_line("blue", dim=301),
        make_line("is") + " ",
        make_line("is") + "\n",
    ]
    invalid += [
        make_line("odd", number)
        for number in ("nan", "Infinity", "1e999", "1f", "0x1p0", "", "1.2-3")
    ]
    return [(2 * index + 1, text) for index, text in enumerate(valid + invalid)]


def _make_checkpoints(rng: np.random.Generator) -> list[tuple]:
    """Generate model weight rows for three checkpoints.

    Step 9 has zero biases, so padding scores exactly 0. Step 10 is the latest complete one; step 11 is incomplete.
    """
    initial = init_weights(DEFAULT_SHAPE.dims(), 1)
    perturbed = {
        name: values + rng.normal(0, 0.05, values.shape).astype(np.float32)
        for name, values in initial.items()
    }
    weights_by_step = {9: initial, 10: perturbed, 11: dict(list(initial.items())[:9])}
    return [
        (step, name, w.shape, w.ravel())
        for step, weights in weights_by_step.items()
        for name, w in weights.items()
    ]


def _make_scores(rng: np.random.Generator, qids: list[str]) -> list[tuple]:
    edge_case_logits = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        800.0,
        -800.0,
        0.7,
        0.0,
        -0.0,
    ]
    rows = []
    for run, step, split in [
        (r, s, n)
        for r in (1, 5_000_000_000)
        for s in (0, 50, 100)
        for n in ("train", "valid")
    ]:
        for qid in qids:
            target = (
                [None, 2, 0, 0, 0, 1, 1][rng.integers(7)]
                if (run, step) != (1, 100)
                else 0
            )
            logit = (
                round(rng.normal(target or 0), 1)
                if rng.random() < 0.7
                else edge_case_logits[rng.integers(9)]
            )
            rows.append(
                (
                    run,
                    split,
                    step,
                    qid,
                    target,
                    logit,
                    START + timedelta(minutes=int(rng.integers(200))),
                )
            )
    tied_rows = [
        (3, "valid", step, qids[0], 1, 0.7, START - timedelta(days=9))
        for step in (4, 2)
    ]
    return [*rows, *rows[::5], *tied_rows, (3, "valid", 6, qids[0], 1, None, START)]


def _make_deliveries() -> list[tuple]:
    def make_weather_record(*fields: str) -> str:
        return ",".join([*fields, *["1.5"] * (21 - len(fields))])

    question_header = "qid,question_text,target"
    label_header = "city,year,weekofyear,total_cases"
    base_fields = ("sj", "2001", "1", "2001-01-01", "7000000000")
    weather_records = [
        ",".join(WEEKLY_FEATURES.names),
        make_weather_record(*base_fields, "", "NaN", "-1e-3", ".5", '"2"'),
        make_weather_record('" a,b "', "+2001", "-1", "", "1"),
        *(
            make_weather_record(*base_fields, number)
            for number in ("nan", " 1", "1e999", "Infinity", '"1,5"', "1d")
        ),
        make_weather_record("", *base_fields[1:]),
        make_weather_record("sj", "3000000000", *base_fields[2:]),
        make_weather_record("sj", "2001.0", *base_fields[2:]),
        make_weather_record(*base_fields) + ",1",
        ",".join(base_fields),
    ]
    bodies = [
        (
            "questions",
            f'{question_header}\r\n001,"say ""hi"",\r\n\r\nok\nnext",1\r\n\r\n2, n/a \\ ,0\r\n3,,0\r\n4,"",1',
        ),
        (
            "questions",
            f'\n\n{question_header}\n{question_header}\n,x,1\n5,x\n6,x,1,\n7,x,01\n8,x, 1\n"9","é😀","0"\n9,y,0\n9,y,0\n',
        ),
        (
            "questions",
            f'{question_header}\n10,"{"long, " * 30_000}",1\n11,"{chr(34) * 20_000}",0\n',
        ),
        ("questions", ""),
        ("questions", question_header),
        ("features", "\n".join(weather_records)),
        (
            "labels",
            f"{label_header}\nsj,2015,1,5\nsj,2015,1,3\nsj,2015,2,0\nnew,2030,1,1\nsj,2015,5,-2\nsj,2015,6,x",
        ),
        (
            "labels",
            f"{label_header}\r\nsj,2015,1,4\r\nsj,2015,7,8\r\n,2015,1,9\r\nsj,2015,8,3000000000\r\n",
        ),
        ("labels", f'{label_header}\nsj,2015,7,2\n"sj",2015,2,77\nsj,2015,9'),
    ]
    hour_offsets = [0, 0, 0, 0, 0, 0, 9, 1, 1]
    return [
        (index, kind, START + timedelta(hours=hour_offsets[index]), body)
        for index, (kind, body) in enumerate(bodies)
    ]
