import datetime as dt
from decimal import Decimal

from ledgerlake.operators.trial_balance import month_end_balances

LEDGER = "row_id long, entity_id long, date date, account_code string, debit decimal(18,2), credit decimal(18,2)"
OPENING = "entity_id long, account_code string, opening_debit decimal(18,2), opening_credit decimal(18,2)"


def _months():
    out, y, m = [], 2024, 1
    while (y, m) <= (2025, 12):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def brute(ledger, opening):
    months = _months()
    keys = {}
    for e, code, od, oc in opening:
        k = (e, code.strip())
        keys.setdefault(k, [Decimal(0), months[0]])
        keys[k][0] += (od or 0) - (oc or 0)
    lines = [(e, (c or "").strip(), d, (dr or 0) - (cr or 0)) for _, e, d, c, dr, cr in ledger
             if d is not None and (c or "").strip() and d < dt.date(2026, 1, 1)]
    for e, c, d, net in lines:
        first = max(dt.date(d.year, d.month, 1), months[0])
        k = (e, c)
        if k not in keys:
            keys[k] = [Decimal(0), first]
        keys[k][1] = min(keys[k][1], first)
    out = {}
    for (e, c), (ob, first) in keys.items():
        for m in months:
            if m < first:
                continue
            end = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
            mv = sum((n for e2, c2, d, n in lines if (e2, c2) == (e, c) and m <= d < end), Decimal(0))
            cl = ob + sum((n for e2, c2, d, n in lines if (e2, c2) == (e, c) and d < end), Decimal(0))
            out[(e, c, m)] = (mv, cl)
    return out


def test_month_end_balances_match_brute_force(spark):
    D = Decimal
    ledger = [
        (1, 1, dt.date(2023, 6, 1), "1010", D("5.00"), None),     # before the span: brought forward
        (2, 1, dt.date(2024, 3, 15), "1010", D("10.00"), None),
        (3, 1, dt.date(2024, 3, 20), "1010", None, D("4.00")),
        (4, 1, dt.date(2025, 12, 31), "2000", None, D("7.00")),   # first month is December 2025
        (5, 1, None, "2000", D("1.00"), None),                    # null date: left out
        (6, 2, dt.date(2026, 2, 1), "1010", D("3.00"), None),     # after the span
        (7, 2, dt.date(2024, 1, 2), "", D("3.00"), None),         # blank code
        (8, 1, dt.date(2024, 3, 20), "1010", None, D("4.00")),    # repeat counts
    ]
    opening = [(1, "3000", None, D("20.00")), (3, "1200", D("2.00"), None)]
    got = {(r.entity_id, r.code, r.month): (r.movement, r.closing)
           for r in month_end_balances(spark.createDataFrame(ledger, LEDGER),
                                       spark.createDataFrame(opening, OPENING)).collect()}
    assert got == brute(ledger, opening)
