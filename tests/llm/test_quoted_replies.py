import random

from ledgerlake.llm.quoted_replies import reply_order

SCHEMA = "conv_id long, turn int, role string, text string, position int"

# Made up for the tests: a short mail thread with nested quotes.
THREAD = [
    (1, 0, "user", "Where is the key?\nI looked everywhere."),
    (1, 1, "assistant", "> Where is the key?\n> I looked  EVERYWHERE.\nUnder the mat."),
    (1, 2, "user", "How is the weather?"),
    (1, 3, "user", "> > Where is the key?\n> > I looked everywhere.\n> Under the mat.\n\nFound it, thanks."),
    (1, 4, "assistant", ">How is the weather?\nSunny."),
    (1, 5, "user", ">>> Where is the key?\n>>> I looked everywhere.\n>> Under the mat.\n> Found it, thanks.\nGood."),
    (2, 0, "user", "> Where is the key?\n> I looked everywhere.\nThis quotes another conversation."),
]


def test_threads_are_put_in_reply_order(spark):
    got = reply_order(spark.createDataFrame([(*r, 7) for r in THREAD], SCHEMA)).collect()
    first = sorted((r for r in got if r.conv_id == 1), key=lambda r: r.position)
    assert [(r.turn, r.parent_turn, r.depth) for r in first] == [(0, None, 0), (1, 0, 1), (3, 1, 2), (5, 3, 3), (2, None, 0), (4, 2, 1)]
    assert [r.text for r in first] == ["Where is the key?\nI looked everywhere.", "Under the mat.", "Found it, thanks.", "Good.", "How is the weather?", "Sunny."]
    assert first[1].formatted == "<|assistant|>\nUnder the mat.\n"
    assert [(r.parent_turn, r.text) for r in got if r.conv_id == 2] == [(None, "This quotes another conversation.")]


def test_trimmed_quotes_find_their_message(spark):
    # Made up for the test: replies that quote one line or paragraph of a longer message.
    mail = [
        (1, 0, "user", "Hello,\nthe roof of the shed leaks.\nThanks"),
        (1, 1, "user", "Hello,\nwhen does the shop open?\n\nThe old key no longer\nfits the door.\nThanks"),
        (1, 2, "assistant", "> when does the shop open?\nAt nine."),
        (1, 3, "assistant", "> Hello,\n> when does the shop open?\nAt ten on Sundays."),
        (1, 4, "assistant", "> the roof of the shed leaks.\n> Thanks\nWe send someone."),
        (1, 5, "user", "> Hello,\n> this was written somewhere else entirely.\nWho wrote this?"),
    ]
    got = reply_order(spark.createDataFrame([(*r, 7) for r in mail], SCHEMA)).collect()
    assert {r.turn: r.parent_turn for r in got} == {0: None, 1: None, 2: 1, 3: 1, 4: 0, 5: None}


def test_long_chains_and_odd_rows(spark):
    chain = [(3, i, "user", (f"> message {i - 1}\n" if i else "") + f"message {i}") for i in range(40)]
    odd = [(None, 1, "user", "> a\nb"), (4, None, None, "x"), (5, 0, "user", None), (5, 1, "user", ""), (5, 1, "user", ""), (5, 2, "user", ">\n> \n>>"), (6, 0, "user", "word " * 20000)]
    got = reply_order(spark.createDataFrame([(*r, 0) for r in chain + odd], SCHEMA)).collect()
    assert len(got) == len(chain) + len(odd)
    assert [r.depth for r in sorted((r for r in got if r.conv_id == 3), key=lambda r: r.position)] == list(range(40))
    assert {r.text for r in got if r.conv_id == 5} == {""}
    assert reply_order(spark.createDataFrame([], SCHEMA)).count() == 0


def most_quoted(quote, turn, said):
    """The message before ``turn`` that equals the quote, or else holds most of it and at least half; the earliest of several."""
    flat = lambda t: " ".join(t.lower().split())
    same = [t for t in range(turn) if flat(said[t]) == flat(quote)]
    if same:
        return same[0]
    parts = lambda text, by: {flat(x) for x in text.split(by)} - {""}
    found = lambda t: max(sum(map(len, parts(quote, by) & (parts(said[t], "\n") | parts(said[t], "\n\n")))) for by in ("\n", "\n\n"))
    best = max(range(turn), key=lambda t: (found(t), -t))
    return best if 2 * found(best) >= len(flat(quote)) else None


def test_parents_equal_comparing_every_message(spark):
    # Made up for the test: messages of few different lines, each quoting some lines of an earlier one.
    rng = random.Random(8)
    lines = [f"line {'x' * rng.randrange(12)} {i}" for i in range(9)] + [""]
    rows, want = [], {}
    for conv in range(12):
        said = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 6))).strip("\n") or "start" for _ in range(14)]
        for turn, own in enumerate(said):
            quoted = said[rng.randrange(turn)].split("\n") if turn else []
            i = rng.randrange(len(quoted)) if quoted else 0
            quoted = quoted[i : i + rng.randrange(1, 4)] + [rng.choice(lines)] * (turn % 4 == 3)
            quote = "\n".join(quoted)
            want[conv, turn] = most_quoted(quote, turn, said) if quote.strip() else None
            rows.append((conv, turn, "user", "".join(f"> {x}\n" for x in quoted) + own, 0))
    got = {(r.conv_id, r.turn): r.parent_turn for r in reply_order(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == want
    assert sum(v is not None for v in want.values()) > 100
