"""Small synthetic input tables covering edge cases, including intentionally malformed CSV text."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan

MISSING_VALUES = (None, nan, inf, -inf)
KEYS = ("v1", "v10", "v2", "V1", " v1", "", "vø", "ｖ", "\U0001d42f", None)
LABELS = ("ok", "ok", "ok", "fraud", "unkn", "unkn", "unkn", "OK", "unkn ", "", None)
MODELS = ("a", "A", "b", "unlisted")
START = datetime(2025, 3, 1, 22, tzinfo=UTC)

REPORT_LINES = (
    "v1,p1,2,3.5,ok",
    "v1,p1,2,3.5,ok",
    '"v7, north","say ""hi""", 40 ,+.5e1,"unkn"\r',
    'NA,"NULL","",NaN,',
    "na, NA,5.,-0,Ok ",
    "vø\U0001d42f,p,1E3,1e-999,fraud",
    "",
    "\r",
    None,
    " ",
    "v1,p1,2,3",
    "v1,p1,2,3,ok,",
    '"v1,p1,2,3,ok',
    'v"1,p1,2,3,ok',
    '"v1"x,p1,2,3,ok',
    'v1,p1,2,3,ok,"',
    "v1,p1,2,3,ok\r\r",
    "v1,p1,1e999,3,ok",
    "v1,p1,2,Infinity,ok",
    "v1,p1,15d,3,ok",
    "v1,p1,0x1F,3,ok",
    "v1,p1,２,3,ok",
    "v1,p1, ,3,ok",
    "v1,p1,\t2,3,ok",
    "v1,p1,.,3,ok",
    '"' + 'x""' * 20_000 + '",p1,2,3,ok',
)
SERIES_FILES = (
    "\ufeffYear,A,a, A\r\n2000,1,2.5,-3e2\r\n2001,NA,, 4\r\n",
    "Year,Year\n7,1\n0007,2\n\n12345,3\n 8,4\n9,5,6\n9\nSource: none,\n10,1e999",
    "Year,A\n2000,1\r",
    "Year,A,A\n2000,1,2\n",
    "Year,A,\n2000,1,2\n",
    "year,A\n2000,1\n",
    "Year\n2000\n",
    "Year,A\n",
    "",
    None,
)


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    points = series_points(rng)
    return {
        "reports": reports(rng),
        "report_lines": [
            (n, "f.csv", n, text) for n, text in enumerate(("header", *REPORT_LINES), 1)
        ],
        "coded_reports": coded_reports(rng),
        "inspections": inspections(rng),
        "candidate_models": [("a", 0.4), ("A", nan), ("b", 0.5), ("silent", 0.5)],
        "model_scores": model_scores(rng),
        "staged_scores": staged_scores(rng),
        "series_points": points,
        "series_files": [(n, f"{n}.csv", text) for n, text in enumerate(SERIES_FILES)],
        "series_revisions": series_revisions(rng),
        "forecast_runs": forecast_runs(rng, points),
        "series_requests": [
            (n, *request)
            for n, request in enumerate(
                [
                    (1, "A"),
                    (1, "A"),
                    (1, "A "),
                    (1, None),
                    (None, "A"),
                    (99, "A"),
                    (9, "A"),
                ]
            )
        ],
    }


def maybe_missing(rng, value, missing_rate=0.15):
    return rng.choice(MISSING_VALUES) if rng.random() < missing_rate else value


def with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def reports(rng):
    def make_report(row_id):
        quant, val = (
            maybe_missing(rng, float(rng.randint(-1, upper_bound)))
            for upper_bound in (5, 12)
        )
        timestamp = (
            None if row_id % 17 == 0 else START + timedelta(hours=rng.randint(0, 60))
        )
        return (
            row_id,
            rng.choice(KEYS),
            rng.choice(KEYS),
            quant,
            val,
            rng.choice(LABELS),
            timestamp,
        )

    duplicates = [
        (row_id, "v1", "v2", 2.0, 6.0, "ok", START) for row_id in range(1000, 1150)
    ]
    unseen_key_rows = [
        (2000, "new", "new", None, nan, "unkn", START),
        (2001, "new", "v1", 3.0, None, "unkn", START),
    ]
    return (
        [make_report(row_id) for row_id in range(-5, 300)]
        + duplicates
        + unseen_key_rows
    )


def coded_reports(rng):
    def make_report(row_id):
        keys = [rng.choice((-1.5, -0.5, 0.0, 1.0, 2.75, 17.0, 17.0)) for _ in range(2)]
        features = [*keys, float(rng.randint(0, 4)), rng.uniform(-5, 50)]
        if row_id % 13 == 0:
            features[row_id % 4] = rng.choice(MISSING_VALUES[1:])
        return (2**60 + row_id, *features, rng.choice(LABELS))

    duplicates = [
        (row_id, 17.0, 1.0, 2.0, 9.0, rng.choice(LABELS)) for row_id in range(150)
    ]
    return (
        [make_report(row_id) for row_id in range(300)]
        + duplicates
        + [(-1, 400.0, 500.0, 1.0, 1.0, "unkn")]
    )


def inspections(rng):
    verdicts = ("ok", "ok", "fraud", "fraud", "pending", "Fraud", None)
    rows = [
        (
            n,
            rng.choice((rng.randint(0, 60), 5, 9999)),
            rng.choice(verdicts),
            START + timedelta(rng.randint(0, 2)),
        )
        for n in range(300)
    ]
    return with_duplicates(rng, rows)


def model_scores(rng):
    rows = [
        (
            row_id,
            model,
            rng.choice(("train", "valid", "score")),
            maybe_missing(rng, rng.randint(0, 10) / 10),
        )
        for row_id in range(-10, 300)
        for model in MODELS
    ]
    single_class_rows = [
        (row_id, "only_ok", "valid", 0.1) for row_id in range(1000, 1003)
    ]
    return with_duplicates(
        rng,
        [
            *rows,
            *single_class_rows,
            (1000, "only_train", "train", -0.0),
            (2000, "only_ok", "score", 1.0),
        ],
    )


def staged_scores(rng):
    def make_probabilities():
        return [
            maybe_missing(rng, rng.randint(0, 4) / 4)
            for _ in range(rng.choice((0, 5, 40, 40)))
        ]

    rows = [
        (
            row_id,
            model,
            rng.choice(("train", "valid")),
            None if row_id % 19 == 0 else make_probabilities(),
        )
        for row_id in range(80)
        for model in MODELS
    ]
    return with_duplicates(rng, rows)


def series_points(rng):
    def random_walk(length, level=50.0):
        return [level := level + rng.gauss(0.2, 1) for _ in range(length)]

    base_series = random_walk(20)
    panels = {
        1: {
            "A": random_walk(30),
            "a": random_walk(30),
            "\U0001d42f": random_walk(30),
            "ｖ": random_walk(30),
        },
        2: {"A": [1e6 * value for value in random_walk(18)]},
        3: {"A": random_walk(20), "constant": [5.0] * 20},
        4: {"A": base_series, "collinear": [2 * value + 1 for value in base_series]},
        5: {"A": random_walk(25), "late": random_walk(20)},
        6: {
            "A": [maybe_missing(rng, value) for value in random_walk(30)],
            "B": random_walk(30),
        },
        7: {"A": random_walk(1), "B": random_walk(1)},
        8: {"A": random_walk(7, level=-20.0), "blank": [None] * 7},
        9: {"A": [nan, inf]},
        10: {"zeros": [0.0] * 19},
        11: {name: random_walk(5) for name in "ABCD"},
        12: {"A": random_walk(13), "B": random_walk(13)},
    }
    rows = [
        (panel_id, name, yr, reading)
        for panel_id, series_by_name in panels.items()
        for name, readings in series_by_name.items()
        for yr, reading in enumerate(readings, 2021 - len(readings))
    ]
    return with_duplicates(rng, rows)


def series_revisions(rng):
    def make_revision(n):
        point_key = (
            rng.choice((2, 6, 7, 9, 50)),
            rng.choice(("A", "B")),
            rng.randint(2018, 2022),
        )
        return (
            n,
            *point_key,
            maybe_missing(rng, rng.uniform(0, 9), 0.3),
            START + timedelta(rng.randint(0, 2)),
        )

    corrections = [(500, 1, "A", 2010, 49.0, START), (501, 8, "A", 2021, -18.0, START)]
    return with_duplicates(rng, [make_revision(n) for n in range(120)] + corrections)


def forecast_runs(rng, points):
    series_keys = sorted({(panel_id, name) for panel_id, name, _, _ in points})

    def make_run(run_id):
        forecasts = [
            maybe_missing(rng, rng.uniform(40, 60)) for _ in range(rng.randint(0, 6))
        ]
        kind = rng.choice(("evaluate", "predict", "Predict"))
        target = (rng.choice(MODELS), *rng.choice([*series_keys, (1, " A")]), kind)
        return (
            run_id,
            *target,
            rng.randint(2014, 2020),
            None if run_id % 23 == 0 else forecasts,
        )

    tied_runs = [
        (1000 + 2 * i + j, model, 10, "zeros", kind, 2015, [0.5, 0.25])
        for i, model in enumerate(("b", "a"))
        for j, kind in enumerate(("evaluate", "predict"))
    ]
    return [make_run(run_id) for run_id in range(600)] + tied_runs
