"""Structure repair of conversations, against every possible list of edits."""

import hashlib
import itertools
import random
import re

from tessera.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(marks):
    """Try all lists of edits up to the cost of deleting every turn."""
    best = (2 * len(marks), "D" * len(marks))

    def go(at, cost, edits, roles):
        nonlocal best
        if cost > best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if at == len(marks):
            if SOUND.fullmatch(roles):
                best = min(best, (cost, edits))
        else:
            mark = marks[at]
            go(at + 1, cost + 2, edits + "D", roles)
            if mark != turn_repair.BAD:
                more = 5 * mark.isupper()
                go(at + 1, cost + more, edits + "K", roles + mark.lower())
                for role in "ua":
                    go(at + 1, cost + more + 1, edits + "R", roles + role)
        for role in "ua":
            go(at, cost + 5, edits + "I", roles + role)

    go(0, 0, "", "")
    return best


def test_repairs_are_cheapest_and_least_as_text():
    rng = random.Random(1)
    some = ["".join(rng.choices("suaxSUAX-", [3, 9, 9, 1, 1, 3, 3, 1, 2], k=rng.randint(4, 9))) for _ in range(1500)]
    for marks in itertools.chain(map("".join, (m for n in range(4) for m in itertools.product("suaxUA-", repeat=n))), some):
        assert turn_repair.repair(marks) == cheapest(marks), marks


def test_a_long_conversation_is_repaired_in_little_time():
    marks = "".join(random.Random(2).choices("suaUA-", k=20_000))
    cost, edits = turn_repair.repair(marks)
    assert len(edits) - edits.count("I") == len(marks)
    assert cost == sum({"D": 2, "I": 5, "K": 0, "R": 1}[e] for e in edits) + sum(
        5 for mark, edit in zip(marks, edits.replace("I", "")) if mark.isupper() and edit != "D")


def test_report_of_odd_conversations(spark):
    # Made-up turns: gaps, blanks, repeats, broken texts, unknown and missing roles.
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi there."), (1, 4, "assistant", "Hello!"),
             (2, 0, "user", "One."), (2, 1, "user", " \n"), (2, 2, "assistant", "Two"), (2, 2, "assistant", "Two"),
             (3, None, None, None), (3, None, "tool", "x."), (None, 7, "assistant", "é." * 9000), (4, 0, "user", "Why?")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS edits", "2 AS place")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_report(frame).collect()}
    assert found == {
        1: (2, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi there.\nassistant:Hello!")),
        2: (0, 1, 1, 1, 2, 8, "DDDD", digest("")),
        3: (0, 1, 0, 0, 1, 4, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 2, "D", digest("")),
        None: (0, 0, 0, 0, 0, 2, "D", digest(""))}


def test_repaired_turns_are_sound(spark):
    rng = random.Random(3)
    # Made-up turns in random roles; some texts break off.
    turns = [(c, t, rng.choice(["user", "assistant", "system", "bot"]), f"Turn {t}" + rng.choice(["", ".", ".", "."]))
             for c in range(200) for t in range(rng.randint(1, 12))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    audits = turn_repair.audit_conversations(frame)
    rows = {}
    for r in turn_repair.repaired_turns(frame, audits).collect():
        assert r["place"] == len(rows.setdefault(r["conv_id"], []))
        rows[r["conv_id"]].append(r["role"])
    kept = {r["conv_id"]: len(r["edits"]) - r["edits"].count("D") for r in audits.collect()}
    assert {c: len(rows.get(c, [])) for c in kept} == kept
    assert all(SOUND.fullmatch("".join(role[0] for role in roles)) for roles in rows.values())


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(none).collect() == []
