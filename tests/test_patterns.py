"""Fraud patterns against counts of every combination in plain Python."""

import random
from itertools import combinations

import pytest

from cardsleuth.operators.patterns import fraud_patterns

NAMES = ("Device_Type", "Location", "IP_Address_Flag", "Card_Type")


def test_patterns_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        row = (rng.choice(["mobile", "laptop", None]), rng.choice(["oslo", "rome", "lima"]), rng.choice([0, 1, None]), rng.choice(["debit", "credit"]))
        risk = 0.6 if row[:3] == ("mobile", "oslo", 1) else 0.1
        rows.append((*row, rng.choice([None, 2]) if rng.random() < 0.05 else int(rng.random() < risk)))
    labelled = [r for r in rows if r[-1] in (0, 1)]

    counts = {}
    for *values, label in labelled:
        present = [f"{c}={v}" for c, v in zip(NAMES, values) if v is not None]
        for size in range(4):
            for chosen in combinations(present, size):
                n, frauds = counts.get(chosen, (0, 0))
                counts[chosen] = (n + 1, frauds + label)
    rate = {c: frauds / n for c, (n, frauds) in counts.items()}
    expected = {}
    for chosen, (n, frauds) in counts.items():
        if chosen and n >= 50:
            highest = max(rate[part] for part in combinations(chosen, len(chosen) - 1))
            if rate[chosen] > highest:
                expected[(*chosen, "", "")[:3]] = (n, frauds, pytest.approx(rate[chosen]), pytest.approx(rate[chosen] / highest))

    df = spark.createDataFrame(rows, "Device_Type string, Location string, IP_Address_Flag int, Card_Type string, Fraud_Label int")
    out = {tuple(r)[:3]: tuple(r)[3:] for r in fraud_patterns(df, NAMES, min_rows=50).collect()}
    assert out == expected and ("Device_Type=mobile", "Location=oslo", "IP_Address_Flag=1") in out
    assert fraud_patterns(df.limit(0), NAMES).isEmpty()
