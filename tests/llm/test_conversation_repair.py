"""Repairs of made-up, deliberately damaged conversations against a search over all edits."""

import hashlib
import random
import re
from functools import lru_cache

from routecast.llm.conversation_repair import repair_conversations, repair_reports

TURNS = "conv_id long, turn long, role string, text string, source string"
WHITE = " \t\n\x0b\x0c\r"


def brute_force(turns):
    """The report of one conversation from (turn, role, text) rows, trying every edit at every turn."""
    space = lambda value: " " if value is None else value
    rows = sorted(((t, space(r), space(x)) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(i, roles, inserted):
        """Cheapest (cost, edits, lines) from turn i on, after turns with these role initials."""
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            options.append((0, "", ()))
        follows = "a" if roles.endswith("u") else "u"
        short = lambda role: "s" if roles + role == "s" else "su" if (roles + role)[-2:] == "su" else "ua" if role == "a" else "u"
        name = {"u": "user", "a": "assistant"}[follows]
        if inserted < 2:
            cost, edits, lines = best(i, short(follows), inserted + 1)
            options.append((cost + 5, "I" + edits, (f"{name}:", *lines)))
        if i < len(rows):
            cost, edits, lines = best(i + 1, roles, 0)
            options.append((cost + 2, "D" + edits, lines))
            if faults[i] in (None, "truncated"):
                extra, (_, role, text) = 5 if faults[i] else 0, rows[i]
                cost, edits, lines = best(i + 1, short(follows), 0)
                options.append((cost + 1 + extra, "R" + edits, (f"{name}:{text}", *lines)))
                if role[:1] == follows or (role[:1] == "s" and not roles):
                    cost, edits, lines = best(i + 1, short(role[:1]), 0)
                    options.append((cost + extra, "K" + edits, (f"{role}:{text}", *lines)))
        return min(options, default=(10**6, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(kind) for kind in ("blank", "duplicate", "truncated")],
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def reports(spark, rows):
    table = spark.createDataFrame([(*row, "made up") for row in rows], TURNS)
    got = repair_reports(repair_conversations(table)).collect()
    assert len(got) == len({row[0] for row in rows})
    return {row.conv_id: tuple(row)[1:] for row in got}


def test_every_repair_is_the_cheapest(spark):
    rng, conversations = random.Random(3), {}
    texts = ["Hello there.", "How so?", "It is raining", "", " \t", None, "Fine!", "Çok iyi.", "wait. \n"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    for conv_id in range(400):
        conversations[conv_id] = [
            (rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 7))
        ]
    conversations[None] = [(1, "user", "Who is this?"), (2, "assistant", "Nobody.")]
    got = reports(spark, [(i, *turn) for i, turns in conversations.items() for turn in turns])
    assert got == {i: brute_force(turns) for i, turns in conversations.items()}


def test_long_conversation_spans_many_batches(spark):
    """25,000 turns in one conversation arrive in several batches and give one repair."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(25_000) if i != 12_001]
    gaps, *counts, cost, audit, _ = reports(spark, rows)[1]
    # Without the missing answer two user turns meet: one is deleted or answered by a new turn.
    assert (gaps, counts, cost, len(audit)) == (1, [0, 0, 0, 1], 2, 24_999)


def test_edits_give_the_repaired_turns(spark):
    table = spark.createDataFrame([(7, 1, "user", "Hi.", "x"), (7, 2, "user", "Hello.", "x"), (7, 3, "user", "Bye.", "x")], TURNS)
    edits = repair_conversations(table).collect()
    assert [(e.edit, e.new_role, e.text) for e in edits] == [("D", None, "Hi."), ("K", "user", "Hello."), ("R", "assistant", "Bye.")]
    assert [e.last for e in edits] == [False, False, True]


def test_no_turns_give_no_rows(spark):
    assert repair_reports(repair_conversations(spark.createDataFrame([], TURNS))).collect() == []
