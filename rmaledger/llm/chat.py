"""Conversations as training texts of a bounded number of tokens.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes one text: the system turn, a few turns of history, then the
span's own turns.  Only assistant turns that appear for the first time are
targets of the loss.  Turns are marked by control strings; the same strings
inside a turn get a backslash, which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string of common chat templates.
_REST = r"(/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>|\|)"


def escape(text: Column) -> Column:
    """The text with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*+)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*+)" + _REST, r"$1$2$3")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", budget: int = 2048, history: int = 512, history_turns: int = 4) -> DataFrame:
    """(conv, window, text, repeated, loss): one row per training text.

    A text holds the first turn, if its role is system, up to `history_turns`
    earlier turns of at most `history` tokens, and new turns that fill what is
    left of `budget`, or a single longer one.  A token counts as four bytes of
    text, and a turn's marks as four tokens.  `repeated` tells how many turns at the beginning also stand in an
    earlier text; `loss` has the start and length, in characters, of each
    target.  Turns are ordered by turn, then role, then text; null roles and
    texts are empty.  Turns with a null conversation form one conversation.
    """
    t = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                     F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("body"))
    order = Window.partitionBy("conv").orderBy("turn", "role", "body")
    t = t.withColumn("pos", F.row_number().over(order)).withColumn("system", (F.col("pos") == 1) & (F.col("role") == "system"))
    t = t.withColumn("size", F.ceil(F.octet_length("body") / 4) + 4)
    # The system turn is repeated in every text, so it takes its room from each.
    room = F.greatest(F.lit(budget - history) - F.first(F.when(F.col("system"), F.col("size")).otherwise(0)).over(order), F.lit(1))
    t = t.withColumn("room", room).withColumn("size", F.when(F.col("system"), 0).otherwise(F.col("size")))
    t = t.withColumn("end", F.sum("size").over(order)).withColumn("start", F.col("end") - F.col("size"))
    # Turns that lie within one stretch of so many tokens share a span; one that crosses into the next stands alone.
    stretch = F.floor(F.col("start") / F.col("room"))
    t = t.withColumn("span", 2 * stretch + F.when(F.floor((F.col("end") - 1) / F.col("room")) > stretch, 1).otherwise(0))
    t = t.withColumn("span", F.when(F.col("system"), F.coalesce(F.lead("span").over(order), "span")).otherwise(F.col("span")))
    t = t.withColumn("opens", F.coalesce(F.lag("span").over(order) != F.col("span"), F.lit(True)))
    piece = F.struct("pos", F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"),
                     escape(F.col("body")).alias("body"), (F.col("role") == "assistant").alias("target"))
    later = [F.lead(F.struct("span", "start", "opens")).over(order) if k == 1 else
             F.lead(F.struct("span", "start", "opens"), k).over(order) for k in range(1, history_turns + 1)]
    t = t.withColumn("piece", piece).withColumn("later", F.array(*later)).withColumn(
        "first", F.first(F.when(F.col("system"), F.struct("span", "piece"))).over(order))
    again = F.filter("later", lambda x: x["opens"] & (x["span"] > F.col("span")) & (x["start"] - F.col("start") <= history))
    uses = F.concat(F.array(F.struct("span", F.lit(False).alias("old"))), F.when(F.col("system"), F.array()).otherwise(
        F.transform(again, lambda x: F.struct(x["span"].alias("span"), F.lit(True).alias("old")))))
    parts = t.select("conv", "first", "piece", F.explode(uses).alias("use"))
    texts = parts.groupBy("conv", F.col("use.span").alias("span")).agg(
        F.array_sort(F.collect_list(F.struct("piece.pos", "piece.head", "piece.body", "piece.target", "use.old"))).alias("pieces"),
        F.first("first").alias("first"))
    system = F.when(F.col("first.span") < F.col("span"), F.array(F.struct(
        "first.piece.pos", "first.piece.head", "first.piece.body", F.lit(False).alias("target"), F.lit(True).alias("old"))))
    texts = texts.withColumn("pieces", F.when(system.isNull(), F.col("pieces")).otherwise(F.concat(system, "pieces")))
    whole = F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END)))
    texts = texts.withColumn("whole", whole).withColumn("sizes", F.transform("whole", lambda x: F.length(x)))
    begin = F.transform("pieces", lambda p, k: F.struct(
        (F.aggregate(F.slice("sizes", F.lit(1), k), F.lit(0), lambda a, b: a + b) + F.length(p["head"])).alias("start"),
        F.length(p["body"]).alias("length"), (p["target"] & ~p["old"]).alias("target")))
    return texts.select(
        F.col("conv").alias(conv_col), F.col("span").alias("window"), F.array_join("whole", "").alias("text"),
        F.size(F.filter("pieces", lambda p: p["old"])).alias("repeated"),
        F.transform(F.filter(begin, lambda b: b["target"]), lambda b: F.struct(b["start"], b["length"])).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    pattern = F.lit(r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>")
    return F.arrays_zip(F.transform(F.regexp_extract_all(text, pattern, F.lit(1)), unescape).alias("role"),
                        F.transform(F.regexp_extract_all(text, pattern, F.lit(2)), unescape).alias("text"))


def conversation_digests(formatted: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """What each conversation's training texts hold: number and digest of the turns, and of the targets of the loss."""
    new = F.expr("slice(turns, repeated + 1, size(turns))")
    read = formatted.withColumn("turns", read_turns(F.col("text"))).select(
        conv_col, "window", F.length("text").alias("chars"),
        F.size(new).alias("n"),
        F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
        F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "").alias("target"))
    joined = read.groupBy(conv_col).agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                        F.array_sort(F.collect_list(F.struct("window", "said", "target"))).alias("w"))
    target = F.array_join("w.target", "")
    return joined.select(conv_col, "n_turns", F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
                         F.length(target).cast("long").alias("loss_chars"), F.sha2(target, 256).alias("loss_sha256"), "formatted_chars")
