"""Small daily series, made up for the tests, with known episodes under the default rule.

Each case is one station's daily maxima from a first date, one value per
day; None marks a day without readings.  Expected records are
(from, to, duration, tropical days, peak).
"""

import datetime as dt

D = dt.date

CASES = {
    "basic": (D(2019, 7, 1), [20, 26, 31, 32, 33, 27, 20], [(D(2019, 7, 2), D(2019, 7, 6), 5, 3, 33.0)]),
    "exact_thresholds": (
        D(2019, 7, 1),
        [24.9, 25, 30, 30, 30, 25, 24.9],
        [(D(2019, 7, 2), D(2019, 7, 6), 5, 3, 30.0)],
    ),
    "too_short": (D(2019, 7, 1), [20, 31, 32, 33, 34, 20], []),
    "too_few_tropical": (D(2019, 7, 1), [20, 26, 31, 32, 29.9, 27, 20], []),
    "scattered_tropical": (
        D(2019, 7, 1),
        [20, 30, 25, 31, 25, 26, 27, 32, 20],
        [(D(2019, 7, 2), D(2019, 7, 8), 7, 3, 32.0)],
    ),
    "split_by_cool_day": (D(2019, 7, 1), [20, 31, 31, 31, 24.9, 31, 31, 31, 20], []),
    "two_runs": (
        D(2019, 7, 1),
        [20, 30, 30, 30, 25, 25, 20, 26, 35, 34, 33, 26, 26, 20],
        [(D(2019, 7, 2), D(2019, 7, 6), 5, 3, 30.0), (D(2019, 7, 8), D(2019, 7, 13), 6, 3, 35.0)],
    ),
    "year_boundary": (
        D(2019, 12, 29),
        [20, 26, 31, 32, 33, 27, 20],
        [(D(2019, 12, 30), D(2020, 1, 3), 5, 3, 33.0)],
    ),
    "all_cool": (D(2019, 7, 1), [10, 11, 12, 13, 14, 15, 16], []),
    "missing_day": (
        D(2019, 7, 1),
        [20, 31, 32, None, 33, 26, 27, 20],
        [(D(2019, 7, 2), D(2019, 7, 7), 5, 3, 33.0)],
    ),
    "gap_not_counted": (D(2019, 7, 1), [20, 31, 32, None, 33, 26, 20], []),
    "open_right": (D(2019, 7, 1), [20, 31, 32, 33, 26, 27], []),
    "open_left": (D(2019, 7, 1), [31, 32, 33, 26, 27, 20], []),
    "all_warm": (D(2019, 7, 1), [31, 31, 31, 31, 31, 31], []),
    "warm_last_day": (
        D(2019, 7, 1),
        [20, 31, 32, 33, 26, 27, 20, 26],
        [(D(2019, 7, 2), D(2019, 7, 6), 5, 3, 33.0)],
    ),
    "warm_first_day": (
        D(2019, 7, 1),
        [26, 20, 31, 32, 33, 26, 27, 20],
        [(D(2019, 7, 3), D(2019, 7, 7), 5, 3, 33.0)],
    ),
}


def daily_rows(cases=CASES):
    rows = []
    for name, (first, values, _) in cases.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append((name, first + dt.timedelta(days=i), float(v)))
    return rows


def expected_records(cases=CASES):
    return sorted(
        (name, *rec) for name, (_, _, recs) in cases.items() for rec in recs
    )
