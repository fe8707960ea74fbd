"""Chat formatting with Spark expressions.

A conversation becomes one string.  Adjacent turns of one role share a block:

    <|im_start|>user<|im_sep|>first text<|im_next|>second text<|im_end|>

Texts may contain anything.  Control strings of this template and of other common ones get a backslash
after their first character (``<|im_end|>`` becomes ``<\\|im_end|>``), and one more if they had some
already.  So no text can pass for a mark, and taking one backslash away gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

#: What follows the first character of a control string: ``<|``, ``<s>``, ``</s>``, ``<<SYS>>``, ``<</SYS>>``, ``[INST]``, ``[/INST]``.
CONTROL = r"(?<=<)(\\*)(\||/?s>|</?SYS>>)|(?<=\[)(\\*)(/?INST\])"
ESCAPED = r"(?<=<)\\(\\*)(\||/?s>|</?SYS>>)|(?<=\[)\\(\\*)(/?INST\])"


def escape(text: Column) -> Column:
    """``text`` without live control strings; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"\\$1$2$3$4")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3$4")


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn`` (null first), then role and text, so ties and repeated rows have one
    order; every row counts.  A null role or text is empty.  Rows with a null ``conv_id`` form one
    conversation.  Other columns are ignored.  An empty table gives an empty result.  A conversation is one
    value of the result, so it must fit into one task.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``: start (from 0) and length in characters of each
    text said by ``learn_from``, in order, without marks.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.col("text")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    role = lambda i: F.get("turns", i)["role"]
    last = F.size("turns") - 1

    def piece(turn: Column, i: Column) -> Column:
        """The turn's text with the marks before and after it."""
        joined = (i > 0) & (role(i - 1) == turn["role"])
        opening = F.when(joined, F.lit(NEXT)).otherwise(F.concat(F.lit(START), escape(turn["role"]), F.lit(SEP)))
        closing = F.when((i < last) & (role(i + 1) == turn["role"]), F.lit("")).otherwise(F.lit(END + "\n"))
        return F.struct(opening.alias("opening"), turn["text"].alias("text"), closing.alias("closing"),
                        (turn["role"] == learn_from).alias("learn"))

    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["opening"])
        span = F.struct(start.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct((start + F.length(p["text"]) + F.length(p["closing"])).alias("at"),
                        F.when(p["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (sorted_turns.withColumn("pieces", F.transform("turns", piece))
            .select("conv_id",
                    F.concat_ws("", F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], p["closing"]))).alias("formatted"),
                    F.aggregate("pieces", begin, step)["spans"].alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``)."""
    literal = lambda mark: mark.replace("|", r"\|")
    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s){literal(START)}(.*?){literal(END)}"))

    def turns(block: Column) -> Column:
        parts = F.split(block, literal(SEP))
        return F.transform(F.split(parts[1], literal(NEXT)),
                           lambda text: F.struct(unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then read turns and learned texts back from the output and digest them."""
    chats = format_conversations(turns)
    spoken = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"] + 1, s["length"])))
    return (chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("read"),
                         F.concat_ws("", learned).alias("learned"))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"),
                    F.sha2(F.concat_ws("", spoken), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
