import datetime as dt
import random
from decimal import Decimal

from ledgerlake.operators.recon import exact_pairs, timing_pairs

BOOK = "row_id long, entity_id long, date date, amount decimal(28,2)"
STMT = "line_id long, entity_id long, date date, amount decimal(28,2)"


def brute_exact(books, stmts):
    used, out = set(), {}
    for rid, e, d, a in sorted(books):
        if a == 0:
            continue
        for lid, e2, d2, a2 in sorted(stmts):
            if lid in used or e2 != e or a2 != a:
                continue
            if d is None or d2 is None or d == d2:
                used.add(lid)
                out[rid] = lid
                break
    return out


def brute_timing(books, stmts, tol=5):
    used, out = set(), {}
    bs = sorted([b for b in books if b[2] is not None and b[3] != 0], key=lambda b: (b[2], b[0]))
    ss = sorted([s for s in stmts if s[2] is not None and s[3] != 0], key=lambda s: (s[2], s[0]))
    for rid, e, d, a in bs:
        for lid, e2, d2, a2 in ss:
            if lid in used or e2 != e or a2 != a:
                continue
            if abs((d2 - d).days) <= tol:
                used.add(lid)
                out[rid] = lid
                break
    return out


def _random_case(seed):
    rnd = random.Random(seed)
    base = dt.date(2024, 1, 1)
    amounts = [Decimal("25.00"), Decimal("100.00"), Decimal("-40.50"), Decimal("0.00")]

    def date():
        return None if rnd.random() < 0.08 else base + dt.timedelta(days=rnd.randint(0, 30))

    books = [(i, rnd.choice([1, 2]), date(), rnd.choice(amounts)) for i in range(1, 40)]
    stmts = [(100 + i, rnd.choice([1, 2]), date(), rnd.choice(amounts)) for i in range(1, 40)]
    return books, stmts


def test_two_passes_match_sequential_greedy(spark):
    for seed in range(4):
        books, stmts = _random_case(seed)
        b = spark.createDataFrame(books, BOOK)
        s = spark.createDataFrame(stmts, STMT)
        ex = exact_pairs(b, s)
        got_exact = {r.row_id: r.line_id for r in ex.collect()}
        want_exact = brute_exact(books, stmts)
        assert got_exact == want_exact
        left_b = [x for x in books if x[0] not in want_exact]
        left_s = [x for x in stmts if x[0] not in set(want_exact.values())]
        got_timing = {r.row_id: r.line_id for r in timing_pairs(b, s, ex).collect()}
        assert got_timing == brute_timing(left_b, left_s)
