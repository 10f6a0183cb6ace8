"""Repairs of conversations against a search through all edits, and on small tables with odd rows."""

from __future__ import annotations

import functools
import hashlib
import random
import re

from sensorflow.llm.conversation_repair import audits, digests, repair


def searched(turns: tuple[str, ...]) -> tuple[int, str]:
    """The least cost and edits of all repairs whose roles are written out in full."""

    @functools.cache
    def rest(at: int, roles: str, inserted: int) -> tuple[int, str]:
        found = [(10**9, "")]
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((0, ""))

        def edit(cost: int, initial: str, after: tuple[int, str]) -> None:
            found.append((cost + after[0], initial + after[1]))

        if re.fullmatch("s?(ua)*u?", roles):
            for role in "ua" if inserted < 3 else "":
                edit(5, "I", rest(at, roles + role, inserted + 1))
            if at < len(turns):
                role, fault = turns[at]
                edit(2, "D", rest(at + 1, roles, 0))
                if fault != "x":
                    stays = 5 if fault == "t" else 0
                    edit(stays, "K", rest(at + 1, roles + role, 0))
                    for new in "ua":
                        edit(1 + stays, "R", rest(at + 1, roles + new, 0))
        return min(found)

    return rest(0, "", 0)


def test_audits_are_the_cheapest_and_least():
    rng = random.Random(2)
    conversations = [[rng.choice("sua ") + rng.choice("---tx") for _ in range(rng.randint(0, 7))] for _ in range(800)]
    assert [(cost, letters) for cost, letters, _, _ in audits(conversations)] == [searched(tuple(c)) for c in conversations]


def test_a_long_conversation_takes_few_rounds():
    # made up: 50,000 turns in good order with one turn missing in the middle
    turns = ["u-", "a-"] * 25_000
    del turns[20_001]
    (cost, letters, places, roles), = audits([turns])
    assert cost == 2 and letters.count("D") == 1 and len(places) == len(roles) == 49_998


def repaired(spark, rows: list[tuple]) -> dict:
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    summary, turns = repair(messages)
    found = {r.conv_id: tuple(r)[1:] for r in summary.collect()}
    texts = {}
    for r in turns.orderBy("conv_id", "nth").collect():
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert {r.conv_id: r.repaired_sha256 for r in digests(turns).collect()} == {
        i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in texts.items()}
    return {i: (*found[i], texts.get(i, [])) for i in found}


def test_repairs_of_small_conversations(spark):
    # chat turns made up for this test
    got = repaired(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So.\n"),
        (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 5, "assistant", "Three"),
        (3, 0, "user", " \t\n"), (3, 0, "user", " \t\n"),
        (4, 1, "user", "Again."), (4, 2, "assistant", "Yes."), (4, 3, "user", "Again."), (4, 4, "assistant", "No."),
        (5, None, "user", "First?"), (5, -2**63, "assistant", "Then."), (5, 2**63 - 1, None, None),
        (None, 0, "assistant", "Alone."), (6, None, "", "Nobody.")])
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", ["system:Be brief.", "user:Why?", "assistant:So.\n"])
    assert got[2] == (3, 0, 0, 1, 1, 3, "KRD", ["user:One?", "assistant:Two?"])
    assert got[3][:7] == (0, 2, 0, 0, 1, 4, "DD") and got[3][7] == []
    assert got[4] == (0, 0, 1, 0, 0, 4, "KDDK", ["user:Again.", "assistant:No."])
    assert got[5][:4] == (0, 1, 0, 0) and got[5][7] == ["user:First?", "assistant:Then."]
    assert got[None][5:] == (2, "D", []) and got[6][5:] == (2, "D", [])


def test_an_empty_table_has_no_conversations(spark):
    summary, turns = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert summary.count() == turns.count() == digests(turns).count() == 0
