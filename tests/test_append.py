import datetime as dt
from decimal import Decimal

from ledgerlake.operators.append import classify_in_order, classify_incoming

INC = ("file_id long, line_no int, entity_id long, txn_no string, voucher_no string, narration string, date date, "
       "code string, dr decimal(18,2), cr decimal(18,2), v string, n string, file_order int")
LEDGER = ("entity_id long, date date, account_code string, debit decimal(18,2), credit decimal(18,2), "
          "voucher_no string, narration string")


def _inc(rows):
    out = []
    for f, ln, d, code, dr, v, n, order in rows:
        out.append((f, ln, 1, "t", v, n, d, code, Decimal(dr), Decimal("0.00"), v.lower(), n.lower(), order))
    return out


def brute(ledger, incoming):
    """Append file by file; each file compared with ledger + earlier appends."""
    full = {(d, c, dr, "0.00", v.lower(), n.lower()) for d, c, dr, v, n in ledger}
    core = {(d, c, dr, "0.00") for d, c, dr, v, n in ledger}
    out = {}
    for order in sorted({r[7] for r in incoming}):
        batch = [r for r in incoming if r[7] == order]
        added = []
        for f, ln, d, c, dr, v, n, _ in batch:
            k = (d, c, dr, "0.00", v.lower(), n.lower())
            cls = "Confirmed" if k in full else "Possible" if k[:4] in core else "New"
            out[(f, ln)] = cls
            if cls != "Confirmed":
                added.append(k)
        for k in added:
            full.add(k)
            core.add(k[:4])
    return out


def test_in_order_append_matches_sequential(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    ledger = [(d1, "1010", "10.00", "V1", "Rent")]
    incoming = [
        (1, 1, d1, "1010", "10.00", "V1", "rent", 1),    # confirmed against ledger
        (1, 2, d1, "1010", "10.00", "RE-V1", "rent", 1),  # possible
        (1, 3, d2, "2000", "5.00", "V2", "x", 1),         # new
        (1, 4, d2, "2000", "5.00", "V2", "x", 1),         # repeat in same file: also new
        (2, 1, d2, "2000", "5.00", "V2", "x", 2),         # confirmed by file 1's append
        (2, 2, d2, "2000", "5.00", "V3", "y", 2),         # possible by file 1's append
        (3, 1, None, "3000", "1.00", "V9", "z", 3),       # null date
        (4, 1, None, "3000", "1.00", "V9", "z", 4),       # null date equals null date
    ]
    led = spark.createDataFrame([(1, d, c, Decimal(dr), Decimal("0.00"), v, n) for d, c, dr, v, n in ledger], LEDGER)
    inc = spark.createDataFrame(_inc(incoming), INC)
    got = {(r.file_id, r.line_no): r.dup_class for r in classify_in_order(inc, led).collect()}
    want = brute([(d, c, dr, v, n) for d, c, dr, v, n in ledger], [(f, ln, d, c, dr, v, n, o) for f, ln, d, c, dr, v, n, o in incoming])
    assert got == want
    # Against the ledger alone, an all-repeat upload is all Confirmed.
    same = spark.createDataFrame(_inc([(9, 1, d1, "1010", "10.00", "V1", "Rent", 1)]), INC)
    assert [r.dup_class for r in classify_incoming(same, led).collect()] == ["Confirmed"]
