r"""Training examples from conversations, one for each assistant turn.

An example holds all turns up to one assistant turn, and only that reply is
trainable. Turns are marked ``<|im_start|>role`` ... ``<|im_end|>``. A text may
hold such marks itself: a backslash put between ``<`` and ``|`` makes them plain
text, and as existing backslashes there gain one too, the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from civicpulse.session import new_work_dir

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def one_line(role: Column) -> Column:
    """A role without line breaks; ``from_one_line`` brings them back."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def from_one_line(role: Column) -> Column:
    parts = F.split(role, r"\\\\", -1)  # every backslash of the role itself was doubled
    return F.array_join(F.transform(parts, lambda part: F.replace(part, F.lit("\\n"), F.lit("\n"))), "\\")


def format_examples(turns: DataFrame) -> DataFrame:
    r"""Examples from the columns conv_id, turn, role and text, one for each assistant turn.

    Returns ``conv_id``, ``example`` (the number of turns it holds), ``text``,
    and ``loss_start`` and ``loss_chars``, the place of the trainable reply in
    characters. What follows a conversation's last assistant turn is kept in one
    more example that trains nothing (``loss_chars`` null).

    Turns are put in order by turn, then role and text. Null texts and roles are
    empty; a line break in a role is written as ``\n``. Repeated rows are repeated
    turns. Rows without a conv_id are one conversation. Further columns are
    ignored; an empty table gives no examples.
    """
    role = F.coalesce("role", F.lit(""))
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), escaped(text).alias("safe"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = F.concat(F.lit(START), escaped(one_line(F.col("role"))), F.lit("\n"), "safe", F.lit(END))
    numbered = rows.select(
        "conv_id", "role", "safe", F.row_number().over(order).alias("example"), F.lead("role").over(order).isNull().alias("last"),
        F.collect_list(rendered).over(so_far).alias("turns"))
    reply = F.col("role") == "assistant"
    return (numbered.where(reply | F.col("last")).withColumn("text", F.array_join("turns", ""))
            .select("conv_id", "example", "text",
                    F.when(reply, F.length("text") - F.length("safe") - len(END)).alias("loss_start"),
                    F.when(reply, F.length("safe")).alias("loss_chars")))


def read_examples(examples: DataFrame) -> DataFrame:
    """Each example with its ``turns`` (role and text) and its trainable ``reply``, without marks and escapes."""
    pieces = F.split("text", r"<\|im_start\|>")
    parts = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(END))
        return F.struct(from_one_line(unescaped(role)).alias("role"), unescaped(text).alias("text"))

    turns = F.transform(parts, turn)
    return examples.select("*", turns.alias("turns"), unescaped(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_chars"))).alias("reply"))


def conversation_report(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Write all examples of some conversations, read them back, and return digests of turns and replies.

    ``formatted_chars`` is the length of the whole conversation as formatted.
    """
    folder = new_work_dir(spark, "chat-examples")
    format_examples(turns).write.parquet(folder)
    stored = spark.read.parquet(folder)
    replies = (read_examples(stored).where("reply is not null").groupBy("conv_id")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "reply"))), lambda x: x["reply"]), "").alias("replies")))
    longest = stored.groupBy("conv_id").agg(F.max("example").alias("example"))
    whole = read_examples(stored.alias("s").join(longest.alias("l"), F.expr("s.conv_id <=> l.conv_id and s.example = l.example"), "left_semi"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (whole.join(replies.withColumnRenamed("conv_id", "replied_in"), F.expr("conv_id <=> replied_in"), "left").withColumn("replies", F.coalesce("replies", F.lit("")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("replies").cast("long").alias("loss_chars"), F.sha2("replies", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
