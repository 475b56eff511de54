import datetime as dt
from collections import defaultdict
from decimal import Decimal

from ledgerlake.operators.trial_balance import trial_balance

LEDGER = "row_id long, entity_id long, date date, account_code string, debit decimal(18,2), credit decimal(18,2)"
OPENING = "entity_id long, account_code string, opening_debit decimal(18,2), opening_credit decimal(18,2)"


def brute(ledger, opening, years):
    out = {}
    for y in years:
        opening_net = defaultdict(Decimal)
        period = defaultdict(lambda: [Decimal(0), Decimal(0), 0])
        earlier = defaultdict(int)
        for e, code, od, oc in opening:
            c = code.strip().removesuffix(".0")
            opening_net[(e, c)] += (od or 0) - (oc or 0)
            earlier[(e, c)] += 1
        for _, e, d, code, dr, cr in ledger:
            c = (code or "").strip().removesuffix(".0")
            if not c or d is None:
                continue
            income = c.isdigit() and 4000 <= int(c) <= 6999
            if d.year < y:
                k = (e, "3100" if income else c)
                opening_net[k] += (dr or 0) - (cr or 0)
                earlier[k] += 1
            elif d.year == y:
                p = period[(e, c)]
                p[0] += dr or 0
                p[1] += cr or 0
                p[2] += 1
        keys = set(opening_net) | set(period) | set(earlier)
        for k in keys:
            on = opening_net.get(k, Decimal(0))
            pd_, pc, n = period.get(k, [Decimal(0), Decimal(0), 0])
            income = k[1].isdigit() and 4000 <= int(k[1]) <= 6999
            if not (n > 0 or on != 0 or (not income and earlier.get(k, 0) > 0)):
                continue
            cn = on + pd_ - pc
            out[(k[0], y, k[1])] = (max(on, 0), max(-on, 0), pd_, pc, max(cn, 0), max(-cn, 0))
    return out


def test_trial_balance_matches_brute_force(spark):
    D = Decimal
    ledger = [
        (1, 1, dt.date(2023, 12, 31), "4000", None, D("100.00")),    # prior-year income closes to 3100
        (2, 1, dt.date(2023, 12, 31), "1010", D("100.00"), None),
        (3, 1, dt.date(2024, 3, 1), "1010.0", D("50.00"), D("0.00")),
        (4, 1, dt.date(2024, 3, 1), " 5000 ", D("0.00"), D("50.00")),
        (5, 1, None, "1010", D("9.00"), None),                       # null date: left out
        (6, 1, dt.date(2025, 1, 2), "", D("1.00"), None),            # blank code: left out
        (7, 2, dt.date(2025, 6, 1), "SUSP-01", D("10.00"), None),
        (8, 2, dt.date(2025, 6, 1), "2000", None, D("10.00")),
        (9, 2, dt.date(2026, 1, 1), "2000", None, D("10.00")),       # after the span
        (10, 1, dt.date(2024, 3, 1), "1010.0", D("50.00"), D("0.00")),  # exact repeat counts
    ]
    opening = [(1, "1010", D("10.00"), None), (1, "3000", None, D("10.00")), (3, "1200", D("0.00"), D("0.00"))]
    tb = trial_balance(spark.createDataFrame(ledger, LEDGER), spark.createDataFrame(opening, OPENING))
    got = {(r.entity_id, r.fiscal_year, r.code): (r.opening_debit, r.opening_credit, r.period_debit, r.period_credit,
                                                  r.closing_debit, r.closing_credit) for r in tb.collect()}
    want = brute(ledger, opening, (2024, 2025))
    assert got == want
