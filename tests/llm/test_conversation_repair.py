import random
from itertools import product

from cinewire.llm.conversation_repair import repair, with_faults
from tests.llm.rows import table

SCHEMA = "conv_id long, turn long, role string, text string, place string"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}


def conversations(spark, rows):
    return table(spark, [(*row, "x") for row in rows], SCHEMA)


def repaired(spark, rows):
    """By conversation: cost, edit letters and the repaired turns."""
    edits = repair(with_faults(conversations(spark, rows))).orderBy("place", "step").collect()
    return {conv: (sum(e.cost for e in edits if e.conv_id == conv), "".join(e.edit for e in edits if e.conv_id == conv),
                   [(e.role, e.text) for e in edits if e.conv_id == conv and e.edit != "D"]) for conv, *_ in rows}


def all_repairs(turns, longest):
    """(cost, letters) of every way to make a sound conversation of up to ``longest`` turns."""
    sound = [""] + [start + "ua" * n for start in ("", "s") for n in range(1, longest // 2 + 1)]

    def ways(i, wanted):
        if i == len(turns):
            yield 2 * len(wanted), "I" * len(wanted)
            return
        initial, fault = turns[i]
        for cost, letters in ways(i + 1, wanted):
            yield 3 + cost, "D" + letters
        if wanted:
            if wanted[0] != "s":
                for cost, letters in ways(i, wanted[1:]):
                    yield 2 + cost, "I" + letters
            if fault not in ("blank", "duplicate"):
                for cost, letters in ways(i + 1, wanted[1:]):
                    if wanted[0] == initial:
                        yield (fault == "truncated") + cost, "K" + letters
                    if wanted[0] != "s":
                        yield 2 + (fault == "truncated") + cost, "R" + letters
    return (way for wanted in sound for way in ways(0, wanted))


def test_edits_equal_brute_force(spark):
    """Conversations of up to three turns made up for the test: every order of roles, some turns cut off."""
    rows, turns = [], {}
    for conv, roles in enumerate(r for n in (1, 2, 3) for r in product(["system", "user", "assistant", None], repeat=n)):
        cut = random.Random(conv).randrange(4)
        rows += [(conv, i, role, f"Turn {i}" + "." * (i != cut)) for i, role in enumerate(roles)]
        turns[conv] = [((role or "")[:1], "truncated" if i == cut else None) for i, role in enumerate(roles)]
    got = repaired(spark, rows)
    assert {conv: got[conv][:2] for conv in turns} == {conv: min(all_repairs(t, 4)) for conv, t in turns.items()}


def test_long_conversation_is_repaired_across_blocks(spark):
    """A conversation of many blocks made up for the test; its edits must be sound and as cheap as one table says."""
    draw = random.Random(4)
    rows = [(1, i, draw.choice(["user", "assistant", "system"]), draw.choice(["", "Same.", f"{i}.", f"{i}"])) for i in range(700)]
    cost, letters, turns = repaired(spark, rows)[1]
    assert [role for role, _ in turns if role != "system"] == ["user", "assistant"] * (len(turns) // 2)
    assert "system" not in [role for role, _ in turns[1:]]
    seen, best = set(), {"": 0, "s": 99, "u": 99, "a": 99}
    onward = {"": "u", "s": "u", "u": "a", "a": "u"}
    for _, _, role, text in rows:
        gone, more = text == "" or (role, text) in seen, not text.endswith(".")
        seen.add((role, text))
        for _ in range(3):
            for state, after in onward.items():
                best[after] = min(best[after], best[state] + 2)
        after = {state: spent + 3 for state, spent in best.items()}
        for state, spent in best.items():
            if not gone:
                new = role[0] if role[0] == onward[state] or role[0] == "s" and state == "" else None
                for to, price in ((new, 0), (onward[state], 2)):
                    if to:
                        after[to] = min(after[to], spent + price + more)
        best = after
    assert cost == min(best[""], best["a"], best["u"] + 2)
    assert len(letters.replace("I", "")) == len(rows)


def test_odd_rows(spark):
    """Nulls, repeated rows and blank turns made up for the test."""
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (2, 1, "user", "Yes."), (2, 1, "user", "Yes."),
            (2, 2, "assistant", "No."), (3, 0, "user", " \t")]
    got = repaired(spark, rows)
    assert got[None] == (5, "DKI", [("user", "Hi."), ("assistant", "")])
    assert got[2] == (3, "KDK", [("user", "Yes."), ("assistant", "No.")])
    assert got[3] == (3, "D", [])
    faults = [r.fault for r in with_faults(conversations(spark, rows)).orderBy("place").collect()]
    assert faults == ["blank", None, None, "duplicate", None, "blank"]
    assert repair(with_faults(conversations(spark, []))).collect() == []
