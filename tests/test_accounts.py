"""Account values and reports against a day-by-day account in plain Python, on made-up picks and prices."""

from __future__ import annotations

import random
from statistics import stdev

import pytest
from pyspark.sql import functions as F

from tidemark.operators.accounts import account_report, account_values

DAYS = [20240131, 20240229, 20240329, 20240430, 20240531]


@pytest.fixture(scope="module")
def market():
    """Prices with gaps, a missing previous close and unknown exit flags; picks that skip months, one without any bars."""
    draw, bars = random.Random(2), {}
    for stock in range(1, 7):
        for day in (m * 100 + d for m in range(202401, 202407) for d in range(1, 30) if draw.random() < 0.6):
            before = 0.0 if draw.random() < 0.03 else 10.0
            bars[f"60000{stock}", day] = draw.uniform(9, 11.2), before, draw.choice([None, *[False] * 12, True])
    picks = [
        (fund, day, [f"60000{s}.SH" for s in draw.sample(range(1, 8), draw.randint(1, 4))])
        for fund, days in (("A", DAYS), ("B", [DAYS[1], DAYS[3]]), ("C", DAYS[-1:])) for day in days
    ]
    return bars, picks


def by_hand(bars, picks):
    rows = {}
    for fund in {p[0] for p in picks}:
        bought = {day: symbols for f, day, symbols in picks if f == fund}
        value, early = 200_000.0, 0
        for day, until in zip(DAYS, [*DAYS[1:], None]):
            if day < min(bought):
                continue
            rows[fund, day] = value, len(bought.get(day, ())), early
            total, early = 0.0, 0
            for symbol in bought.get(day, ()) if until else ():
                growth = 1.0
                for (_, at), (close, before, sells) in sorted((k, v) for k, v in bars.items() if k[0] == symbol[:6] and day < k[1] <= until):
                    growth *= close / before if before else 1
                    if sells:
                        early += at < until
                        break
                total += (growth - 1) / len(bought[day])
            value *= 1 + total
    return rows


def test_accounts_follow_their_picks(spark, market):
    bars, picks = market
    expected = by_hand(bars, picks)
    got = account_values(
        spark.createDataFrame([(f, d, s, 1 / len(all_)) for f, d, all_ in picks for s in all_], "fund_code string, trade_dt int, symbol string, weight double"),
        spark.createDataFrame([(*k, *v) for k, v in bars.items()], "stock_code string, trade_dt int, close double, pre_close double, sells boolean"),
        spark.createDataFrame([(d // 100, d) for d in DAYS], "month int, trade_dt int"), DAYS[-1],
    ).cache()
    found = {(r.fund_code, r.trade_dt): (r.value, r.picks, r.sold_early) for r in got.collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
    assert sum(e for _, _, e in expected.values()) > 0

    report = {r.fund_code: r for r in account_report(got.withColumn("strategy", F.lit("x"))).collect()}
    for fund in "ABC":
        values = [expected[k][0] for k in sorted(expected) if k[0] == fund]
        returns = [b / a - 1 for a, b in zip(values, values[1:])]
        falls = [1 - v / max(values[: i + 1]) for i, v in enumerate(values)]
        r = report[fund]
        assert (r.periods, r.winning) == (len(returns), sum(round(x, 6) > 0 for x in returns))
        assert r.end_value == pytest.approx(values[-1]) and r.total_return == pytest.approx(values[-1] / 200_000 - 1)
        assert r.max_drawdown == pytest.approx(max(falls))
        assert r.volatility == (pytest.approx(stdev(returns)) if len(returns) > 1 else None)
