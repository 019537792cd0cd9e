from hiercast.llm import preferences

SCHEMA = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, row string"
# Conversations made up for the tests.
ASK, GOOD, BAD = ("user", "How far is it?"), ("assistant", "Two miles."), ("assistant", "No idea.")


def test_prompt_once_and_masked_completions(spark):
    pairs = [(1, [ASK, GOOD], [ASK, BAD], "a"), (2, [ASK, GOOD, ASK, GOOD], [ASK, GOOD, ASK], "b"), (3, None, [ASK], "c"),
             (4, [("user", None)], [("user", None), (None, "")], "d"), (5, [BAD, ASK, GOOD], [GOOD], "e"), (6, [], [], "f")]
    out = {r.pair_id: r for r in preferences.preference_examples(spark.createDataFrame(pairs, SCHEMA)).collect()}
    shown = lambda turns: "".join(f"<|{r or ''}|>\n{t or ''}<|end|>\n" for r, t in turns or [])
    for key, chosen, rejected, extra in pairs:
        r = out[key]
        assert r.prompt + r.chosen_completion == shown(chosen)
        assert r.prompt + r.rejected_completion == shown(rejected)
        assert r.row == extra
    assert [out[k].shared_turns for k in range(1, 7)] == [1, 3, 0, 1, 0, 0]
    trained = lambda text, spans: [text[s.start:s.end] for s in spans]
    assert trained(out[1].chosen_completion, out[1].chosen_trained) == ["Two miles.<|end|>\n"]
    assert trained(out[5].chosen_completion, out[5].chosen_trained) == ["No idea.<|end|>\n", "Two miles.<|end|>\n"]
    assert out[2].rejected_completion == "" and out[2].rejected_trained == []


def test_turns_come_in_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, None, None)]
    out = preferences.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.conv_id: [t.text for t in r.turns] for r in out} == {1: ["a", "b"], 2: [None]}
