"""Chat formatting of logged conversations, where each request logs the turns so far again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def format_conversations(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One training text per conversation that no longer one continues.

    A conversation whose turns open another, longer one is a snapshot of it and goes; of equal
    conversations the one with the smallest id stays. Running turn hashes find both by joins on
    (length, hash), in which every hash occurs once per side. Returns the id column, ``n_turns``,
    ``n_copies`` (equal conversations, itself included) and ``formatted``.

    Turns run by number, then role and text; rows repeated exactly count once. A null role reads as
    ``user``, a null text as empty. Rows without an id belong to no conversation and are left out.
    Marker strings inside a text are split by a backslash, so a text cannot end its own turn.
    """
    turns = conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    ordered = Window.partitionBy("id").orderBy("turn", "role", "text")
    placed = turns.distinct().withColumn("at", F.row_number().over(ordered))
    prefixes = (
        placed.withColumn("one", F.xxhash64("at", "role", "text"))
        .withColumn("two", F.xxhash64(F.lit(1), "text", "role", "at"))
        .select(
            "id",
            "at",
            F.bit_xor("one").over(ordered).alias("one"),
            F.bit_xor("two").over(ordered).alias("two"),
            F.lead("at").over(ordered).isNull().alias("complete"),
        )
    )
    key = ["at", "one", "two"]
    whole = prefixes.filter("complete").groupBy(*key).agg(F.min("id").alias("id"), F.count("*").alias("n_copies"))
    continued = prefixes.filter("not complete").select(*key).distinct()
    longest = whole.join(continued, key, "left_anti").select("id", F.col("at").cast("long").alias("n_turns"), "n_copies")
    plain = F.replace("text", F.lit("<|im_"), F.lit("<\\|im_"))
    shown = F.concat(F.lit(OPEN), "role", F.lit("\n"), plain, F.lit(f"{CLOSE}\n"))
    rendered = (
        placed.select("id", F.struct("at", shown.alias("shown")).alias("turn"))
        .join(longest, "id")
        .groupBy("id", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    )
    return rendered.select(F.col("id").alias(id_col), "n_turns", "n_copies", F.array_join("turns.shown", "").alias("formatted"))
