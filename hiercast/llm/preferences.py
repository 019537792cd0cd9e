"""Formatting preference pairs for training: one prompt, two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.rows import packed, unpacked

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"


def conversation_turns(table: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """(conversation, turns): the turns of each conversation in order, as structs (role, text).

    A conversation is one training record, so it fits in memory. Turns with equal numbers follow
    their role and text; a null number comes first.
    """
    turn = F.struct(F.col("turn"), F.col("role"), F.col("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return table.groupBy(conversation).agg(F.transform(
        ordered, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns both conversations start with; turns are equal in role and text, nulls included."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    same = F.zip_with(F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter),
                      lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")


def rendered(turns: Column) -> Column:
    """One string per turn: a header with the role, the text and an end mark."""
    return F.transform(turns, lambda x: F.concat(
        F.lit(TURN_START), F.coalesce(x["role"], F.lit("")), F.lit(ROLE_END),
        F.coalesce(x["text"], F.lit("")), F.lit(TURN_END)))


def trained_spans(turns: Column, strings: Column, trained_role: str) -> Column:
    """Code points of a completion that count for the loss: text and end mark of the trained role's turns."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state, turn):
        end = state["at"] + F.length(turn["string"])
        header = F.length(F.coalesce(turn["role"], F.lit(""))) + len(TURN_START + ROLE_END)
        span = F.struct((state["at"] + header).cast("int").alias("start"), end.cast("int").alias("end"))
        spans = F.when(turn["role"] == trained_role, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    joined = F.zip_with(turns, strings, lambda t, s: F.struct(t["role"].alias("role"), s.alias("string")))
    return F.aggregate(joined, empty, step, lambda state: state["spans"])


def preference_examples(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                        trained_role: str = "assistant") -> DataFrame:
    """Prompt and completions of each pair of conversations (arrays of structs role, text).

    The longest run of turns that both start with becomes ``prompt``. What follows in each becomes
    ``chosen_completion`` and ``rejected_completion``, with ``chosen_trained`` and ``rejected_trained``:
    spans of code points (end exclusive) that count for the loss, which are the trained role's turns.
    ``shared_turns`` is the length of the prompt in turns. A null conversation is an empty one, and
    null roles and texts are empty strings. If one conversation starts with the whole other one, the
    shorter has an empty completion. Input columns stay, unless an added one has their name.
    """
    nothing = F.array().cast("array<struct<role:string,text:string>>")
    sides = {"chosen": F.coalesce(F.col(chosen), nothing), "rejected": F.coalesce(F.col(rejected), nothing)}
    rows = packed(pairs, **sides).withColumn("shared", common_turns(F.col("chosen"), F.col("rejected")))
    prompt = F.array_join(rendered(F.slice("chosen", 1, F.col("shared"))), "")
    added = {"shared_turns": F.col("shared"), "prompt": prompt}
    for side in sides:
        rest = F.slice(side, F.col("shared") + 1, F.size(side))
        added[f"{side}_completion"] = F.array_join(rendered(rest), "")
        added[f"{side}_trained"] = trained_spans(rest, rendered(rest), trained_role)
    return unpacked(rows, pairs.columns, **added)
