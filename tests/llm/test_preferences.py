"""Preference pairs: common prompts, learned segments and odd conversations.  All turns are made up for the test."""

from __future__ import annotations

from retrospect.llm.preferences import format_preferences


def test_prompts_and_completions(spark):
    u, a = "user", "assistant"
    pairs = {
        1: ([(0, u, "hi"), (1, a, "yes")], [(0, u, "hi"), (1, a, "no")]),
        2: ([(0, u, "hi"), (1, a, None), (2, u, "so")], [(0, u, "hi"), (1, a, None)]),
        3: ([(0, u, "x")], [(0, u, "x")]),
        4: ([(0, u, "x")], []),
        5: ([(1, a, "b"), (0, None, "a"), (None, u, "last")], [(1, a, "c"), (0, None, "a")]),
        6: ([(0, u, "same"), (0, u, "same")], [(0, u, "same"), (0, a, "same")]),
    }
    rows = [(p, s == 0, *t, 9) for p, sides in pairs.items() for s, turns in enumerate(sides) for t in turns]
    frame = spark.createDataFrame([*rows, (None, True, 0, u, "x", 9), (7, None, 0, u, "x", 9)], "pair_id long, chosen boolean, turn int, role string, text string, prompt int")
    got = {r.pair_id: r for r in format_preferences(frame).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1].prompt == "<|user|>\nhi<|end|>\n" and got[1].n_common == 1
    assert [tuple(s) for s in got[1].chosen] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("no<|end|>\n", True)]
    assert got[2].n_common == 2 and len(got[2].chosen) == 2 and not any(s.learned for s in got[2].chosen) and got[2].rejected == []
    assert (got[3].n_common, got[3].chosen, got[3].rejected) == (1, [], [])
    assert (got[4].n_common, got[4].prompt, len(got[4].chosen)) == (0, "", 2)
    assert got[5].prompt == "<|unknown|>\na<|end|>\n" and [s.text for s in got[5].chosen][3] == "last<|end|>\n"
    # The parts of a pair give back both conversations.
    for p, sides in pairs.items():
        for turns, end in zip(sides, (got[p].chosen, got[p].rejected)):
            order = sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1] or "", t[2] or ""))
            if turns:
                assert got[p].prompt + "".join(s.text for s in end) == "".join(f"<|{r or 'unknown'}|>\n{t or ''}<|end|>\n" for _, r, t in order)
    assert format_preferences(frame.limit(0)).count() == 0
