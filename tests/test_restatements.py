"""Restated daily figures against a worked example and a replay of the days."""

import datetime as dt
import random

import pytest

from cardsleuth.functions.text import with_missing_as_null
from cardsleuth.operators import cleaning
from cardsleuth.operators.restatements import restated_daily_figures
from tests.helpers import landed


def _figures(rows):
    out = restated_daily_figures(cleaning.coerce_numeric(cleaning.parse_timestamps(with_missing_as_null(rows))))
    return {(r.event_date, r.known_on): (r.n, r.amount, r.frauds) for r in out.collect()}


def test_a_correction_restates_its_day(spark):
    first = {"Timestamp": "2024-05-01 10:00:00", "Transaction_Amount": "10", "received_at": dt.datetime(2024, 5, 1, 12)}
    second = first | {"Transaction_Amount": "30", "Fraud_Label": "1", "received_at": dt.datetime(2024, 5, 3, 0), "source_line": 9}
    day = lambda d: dt.date(2024, 5, d)
    assert _figures(landed(spark, [first, second, second])) == {(day(1), day(1)): (1, 10.0, 0), (day(1), day(3)): (1, 30.0, 1)}
    invalid = second | {"Transaction_Amount": "-1"}
    assert _figures(landed(spark, [first, invalid])) == {(day(1), day(1)): (1, 10.0, 0), (day(1), day(3)): (0, 0.0, 0)}
    assert _figures(landed(spark, [])) == {}


def test_figures_equal_a_replay_of_every_day(spark):
    rng = random.Random(5)
    rows = [
        {
            "Transaction_ID": rng.choice(["A", "B", "C", "D", "E", None]),
            "Timestamp": f"2024-05-0{rng.randint(1, 3)} 1{rng.randint(0, 2)}:00:00",
            "Transaction_Amount": rng.choice(["0.1", "0.2", "7", "0"]),
            "Fraud_Label": rng.choice("01"),
            "received_at": dt.datetime(2024, 5, rng.randint(4, 8), rng.choice([0, 12])),
        }
        for _ in range(40)
    ]
    table = landed(spark, rows)
    expected, before = {}, {}
    for d in range(4, 9):
        known = with_missing_as_null(table.where(f"received_at < timestamp'2024-05-{d + 1:02d} 00:00:00'"))
        now = {}
        for r in cleaning.accepted_rows(cleaning.prepare(known)).collect():
            now.setdefault(r.Timestamp.date(), {})[r.source_line] = (r.Transaction_Amount, r.Fraud_Label)
        for date in now.keys() | before.keys():
            valid = now.get(date, {})
            if valid.keys() != before.get(date, {}).keys():
                expected[date, dt.date(2024, 5, d)] = (len(valid), pytest.approx(sum(a for a, _ in valid.values())), sum(f for _, f in valid.values()))
        before = now
    assert _figures(table) == expected
