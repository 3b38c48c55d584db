"""Conversation repair against a plain search over all edits; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from pitchline.llm.conversation_repair import Costs, find_faults, repair_conversations, transcript_digests

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns, costs):
    """Least (cost, audit, turns) of all ways, kept by the last role only."""

    def with_inserts(ways):
        for _ in range(3):
            more = dict(ways)
            for last, (cost, audit, out) in ways.items():
                for i, name in NAMES.items():
                    if i in FOLLOWS[last]:
                        way = (cost + costs.insert, audit + "I", (*out, f"{name}:"))
                        more[i] = min(more.get(i, way), way)
            ways = more
        return ways

    ways = {"": (0, "", ())}
    for role, text, fault in turns:
        after = {}

        def offer(last, way):
            after[last] = min(after.get(last, way), way)

        for last, (cost, audit, out) in with_inserts(ways).items():
            offer(last, (cost + costs.delete, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                cost += costs.truncated * (fault == "truncated")
                if role[:1] and role[:1] in FOLLOWS[last]:
                    offer(role[:1], (cost, audit + "K", (*out, f"{role}:{text}")))
                for i, name in NAMES.items():
                    if i in FOLLOWS[last]:
                        offer(i, (cost + costs.rerole, audit + "R", (*out, f"{name}:{text}")))
        ways = after
    return min(way for last, way in with_inserts(ways).items() if last in ("", "a"))


def told(rows):
    """Order and faults by their definition."""
    seen, out = set(), []
    space = lambda x: " " if x is None else x
    for _, role, text in sorted((turn is not None and (1, turn) or (0, 0), space(role), space(text)) for turn, role, text in rows):
        core = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.mark.parametrize("costs", [Costs(), Costs(rerole=3, delete=4, insert=1, truncated=2)])
def test_equals_plain_search(spark, costs):
    r = random.Random(5)
    talks = {7: [(k, "user", f"again {k}.") for k in range(40)], 8: [(None, None, None)], 9: [(1, "system", "Only this.")]}
    for conv in range(20, 90):
        roles = ["system", "user", "assistant", "tool", None, ""]
        talks[conv] = [(r.choice([None, k, k, k]), r.choices(roles, [1, 4, 4, 1, 1, 1])[0], r.choice(["Yes.", "no", " \n", None, f"{k}!", f"{k}"])) for k in range(r.randint(1, 12))]
    rows = [(conv, *turn, "x") for conv, turns in talks.items() for turn in turns]
    faults = find_faults(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string"))
    repairs = repair_conversations(faults, costs, stretch=3)
    texts = {x.conv_id: x.sha256 for x in transcript_digests(repairs.turns).collect()}
    found = {x.conv_id: (x.cost, x.audit, x.illegal) for x in repairs.conversations.collect()}
    assert set(found) == set(talks)
    for conv, turns in talks.items():
        own = told(turns)
        cost, audit, out = cheapest(own, costs)
        initials = [role[:1] for role, _, _ in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[conv] == (cost, audit, illegal)
        assert texts.get(conv) == (hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repairs = repair_conversations(find_faults(none))
    assert repairs.conversations.count() == repairs.turns.count() == transcript_digests(repairs.turns).count() == 0
