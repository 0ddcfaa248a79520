"""Conversation repair against a search over all edits; all turns are made up for the tests."""
import hashlib
import heapq
import random
import re

import pytest

from fleetlog.llm import conversations


def cheapest(turns):
    """Cost, audit and roles by a plain search that tries edits in the order of (cost, audit)."""
    queue = [(0, "", 0, "")]
    seen = set()
    while True:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        state = (at, roles[-1:], roles == "s")
        if state in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if fault != "x":
                extra = int(fault == "t")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + new))


def test_cheapest_repair():
    rng = random.Random(1)
    for _ in range(1500):
        turns = [(rng.choice("suuaao"), rng.choice("---tx")) for _ in range(rng.randint(0, 9))]
        letters = "".join(r + f for r, f in turns)
        cost, audit, _ = cheapest(turns)
        assert conversations.parse(letters) == (cost, audit), letters


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(2)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.choice([1, 3, 6, 700 if conv == 5 else 8])):
            text = rng.choice(["Yes.", "No", "", " \t\n", None, "Why? ", "é…", f"Turn {turn}.", f"Turn {turn}!\n"])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            rows += [(conv, rng.choice([turn, turn, turn, None]), role, text, "x")] * rng.choice([1, 1, 1, 2])
    return rows


def test_faults_and_repaired_turns(spark, turns):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, position string").repartition(5)
    plans, repaired = conversations.repair_conversations(frame)
    plans = {r.conv_id: r for r in plans.collect()}
    report = {r.conv_id: r.repaired_sha256 for r in conversations.repair_report(frame).collect()}
    after = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    assert set(plans) == set(report) == {t[0] for t in turns}
    for conv, plan in plans.items():
        own = sorted((t[1:4] for t in turns if t[0] == conv),
                     key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, t[2] or ""))
        seen, letters, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            written = re.sub(r"[\x20\x09-\x0D]+\Z", "", text or "")
            fault = ("blank" if not written else "duplicate" if (role, text) in seen else
                     "truncated" if written[-1] not in ".!?" else None)
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            initial = (role or "o")[0]
            letters.append((initial if initial in "sua" else "o", {None: "-", "truncated": "t"}.get(fault, "x")))
        cost, audit, roles = cheapest(letters)
        numbers = [t[0] for t in own if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        pairs = [a[0] + b[0] for a, b in zip(letters, letters[1:])]
        assert (plan.gaps, plan.cost, plan.audit) == (gaps, cost, audit)
        assert plan.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert {k: plan[k] for k in faults} == faults
        expected, rows = [], iter(own)
        new_roles = iter(roles)
        for edit in audit:
            _, role, text = next(rows) if edit != "I" else (None, None, "")
            if edit != "D":
                new = next(new_roles)
                expected.append((role if edit == "K" else {"u": "user", "a": "assistant"}[new], text))
        assert after.get(conv, []) == expected
        assert report[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in expected).encode()).hexdigest()


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
