"""Chat formatting for preference training.

A preference pair is two conversations that start alike and end differently. Their longest common
prefix of turns is rendered once, as the prompt. What follows in each is rendered as a completion, in
pieces that say whether they count for training: the assistant's words do, the markup of turns and the
words of others do not.

* A null conversation has no turns. Null roles count as ``user``, null texts as empty.
* Equal conversations give a prompt and two empty completions; ``differs`` is then false.
* Repeated rows are rendered one by one; an empty table gives an empty one. Other columns stay, after
  those listed, unless they bear one of their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import let

TURN_START = "<|{role}|>\n"
TURN_END = "<|end|>\n"
TRAINED_ROLE = "assistant"


def _turns(conversation: Column) -> Column:
    """The turns as (role, text) without nulls."""
    empty = F.array().cast("array<struct<role:string,text:string>>")
    return F.coalesce(F.transform(conversation, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text"))), empty)


def _start(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _common(first: Column, second: Column) -> Column:
    """How many turns the two conversations share from the start."""
    shorter = F.least(F.size(first), F.size(second))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(
        F.array().cast("array<int>"))
    differing = F.filter(places, lambda i: F.get(first, i) != F.get(second, i))
    return F.coalesce(F.get(differing, F.lit(0)), shorter)


def _completion(turns: Column, common: Column) -> Column:
    """The turns after the prompt, as pieces (text, train)."""
    def pieces(turn: Column) -> Column:
        trained = turn["role"] == TRAINED_ROLE
        return F.array(
            F.struct(_start(turn).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), trained.alias("train")))

    return F.flatten(F.transform(F.slice(turns, common + 1, F.size(turns)), pieces))


def format_preferences(pairs: DataFrame, key: str = "pair_id", chosen: str = "chosen",
                       rejected: str = "rejected") -> DataFrame:
    """One row per pair: the key, ``prompt, prompt_turns, chosen, rejected, differs``.

    ``pairs`` holds both conversations as arrays of turns with ``role`` and ``text``.
    """
    def rendered(both: Column) -> Column:
        return let(_common(both["a"], both["b"]), lambda n: F.struct(
            F.array_join(F.transform(F.slice(both["a"], 1, n), lambda t: F.concat(
                _start(t), t["text"], F.lit(TURN_END))), "").alias("prompt"),
            n.alias("prompt_turns"),
            _completion(both["a"], n).alias("chosen"), _completion(both["b"], n).alias("rejected"),
            ((n < F.size(both["a"])) | (n < F.size(both["b"]))).alias("differs")))

    made = ["prompt", "prompt_turns", "chosen", "rejected", "differs"]
    others = [c for c in pairs.columns if c not in (key, chosen, rejected, *made)]
    both = F.struct(_turns(F.col(chosen)).alias("a"), _turns(F.col(rejected)).alias("b"))
    row = let(both, rendered)
    return pairs.select(key, row.alias("made_pair"), *others).select(
        key, *[F.col("made_pair")[c].alias(c) for c in made], *others)
