"""Renewal chains against a plain walk, and the laws of dated rates, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from vaultline.plans import rates
from vaultline.plans.renewals import renewal_chains
from vaultline.plans.report import deposit_report
from vaultline.sources.schemas import EXCHANGE_RATES

from bank import D, day, golden, make_tables


def plain_chains(deposits):
    """(deposit, renewals, first start, renewed) by following every predecessor."""
    def back(i):
        _, customer, currency, _, start, _ = deposits[i]
        before = [back(j) for j, d in enumerate(deposits) if customer and d[1:3] == (customer, currency) and d[5] == start]
        return max((n + 1 for n, _ in before), default=0), min([start] + [f for _, f in before])
    return {(d[0], *back(i), any(d[1] and e[1:3] == d[1:3] and e[4] == d[5] for e in deposits)) for i, d in enumerate(deposits)}


def test_chains_equal_a_plain_walk(spark):
    rng = random.Random(2)
    date = lambda n: (dt.date(2022, 1, 1) + dt.timedelta(n)).isoformat()
    rows = [(i, 7, "VND", "1.00", date(30 * i), date(30 * i + 30)) for i in range(55)]
    rows += [(100 + i, rng.choice([7, 7, 7, 8, None]), rng.choice(["VND", "USD", None]), "1.00", date(a), date(a + rng.choice([5, 10, 30])))
             for i, a in enumerate(rng.randrange(0, 60, 5) for _ in range(80))]
    got = renewal_chains(make_tables(spark, term=rows)).collect()
    assert {(r.deposit_id, r.renewals, r.first_start.isoformat(), r.renewed) for r in got} == plain_chains(rows)
    assert max(r.renewals for r in got) >= 54 and len(got) == len(rows)


def quotes(spark, *rows):
    return spark.createDataFrame([(i, day(d), c, D(r)) for i, d, c, r in rows], EXCHANGE_RATES)


def test_a_correction_replaces_its_quote_and_carries_on(spark):
    raw = quotes(spark, (1, "2024-01-01", " usd", "10.00"), (2, "2024-01-01", "USD", "11.00"), (2, "2024-01-01", "USD", "11.00"),
                 (3, "2024-01-03", "USD ", "12.50"), (4, "2024-01-04", "USD", "0.00"), (5, None, "USD", "9.00"), (6, "2024-01-02", "VND", "1.00"))
    got = {(r.day.day, r.currency, r.rate, r.quote_date.day) for r in rates.exchange_rates_load(raw, "2024-01-02", "2024-01-05").collect()}
    assert got == {(2, "USD", D("11.00"), 1), (3, "USD", D("12.50"), 3), (4, "USD", D("12.50"), 3), (5, "USD", D("12.50"), 3)}
    wider = {(r.day.day, r.currency, r.rate, r.quote_date.day) for r in rates.exchange_rates_load(raw, "2023-12-30", "2024-01-09").collect()}
    assert got < wider
    assert {(r.rate_id, r.reason) for r in rates.exchange_rate_quarantine(raw).collect()} == {
        (4, "rate_not_positive"), (5, "missing_date"), (6, "domestic_currency")}


def test_report_without_quotes_is_the_standard_one(spark):
    t = golden(spark)
    late = quotes(spark, (1, "2024-07-01", "USD", "1.00"))
    assert rates.historical_rate_report(t, late).collect() == deposit_report(t).collect()


def test_each_date_has_its_own_rates(spark):
    t = golden(spark)
    table = quotes(spark, (1, "2023-12-01", "usd", "24000.50"), (2, "2024-06-30", "USD", "26000.00"), (3, "2024-01-01", "EUR", "30000.00"))
    demand = {r.item[:3]: (r.opening_amount, r.closing_amount) for r in rates.historical_rate_report(t, table).collect() if r.section == "I"}
    assert demand["I.2"] == (Decimal(200 * 26000 + 10 * 30000 + 70 * 20000), 100 * D("24000.50") + 70 * 20000)
    effects = rates.fx_effect_on_deposits(t, table).collect()
    assert all(r.opening_vnd + r.flow_vnd + r.rate_vnd == r.closing_vnd for r in effects)
    usd = next(r for r in effects if (r["product"], r.currency) == ("demand", "USD"))
    assert (usd.flow_vnd, usd.rate_vnd) == (-100 * D("26000.00"), 100 * (D("24000.50") - D("26000.00")))
