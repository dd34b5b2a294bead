"""Multi-party dialogues as training texts, once from each speaker's side.

For every participant the dialogue is rendered with that speaker as the
assistant and the others as named users. The spans of the assistant's words say
what a model should learn; everything else is context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A longer dialogue is rendered in parts of this many turns, so no dialogue has to fit into one task,
# unless the caller asks for whole dialogues.
TURNS_PER_PART = 256
# Later parts open with the turns of so many numbers before them, as context.
CONTEXT_TURNS = 32
SYSTEM = "system"
UNKNOWN = "unknown"
END = "<|end|>\n"


def header(turn: Column, speaker: Column) -> Column:
    """Line that opens a turn, seen from the side of ``speaker``."""
    return (
        F.when(turn["role"] == speaker, F.lit("<|assistant|>\n"))
        .when(turn["role"] == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user:"), turn["role"], F.lit("|>\n")))
    )


def escaped(text: Column) -> Column:
    """Text in which the marks of the format can't occur."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\u200b|")), F.lit("|>"), F.lit("|\u200b>"))


def perspectives(turns: DataFrame, turns_per_part: int | None = TURNS_PER_PART, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) from each speaker's side.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``rendered`` and
    ``targets``, an array of (start, end) positions in code points, end
    exclusive, that cover the speaker's texts and their end marks. Turns are
    ordered by number, then by role and text; exact copies of a turn count once.
    A NULL role is the speaker "unknown", a NULL text is empty, a NULL turn comes
    first. The system speaks but is nobody's side. Other columns are ignored.

    A dialogue is rendered in parts of ``turns_per_part`` turn numbers, each for all
    who speak anywhere in it. Later parts open with the dialogue's first system
    message and the turns of the last ``context_turns`` numbers before them, at most
    one part's. These are context: ``n_turns`` and ``targets`` leave them out. With
    ``turns_per_part=None`` every dialogue is rendered whole, as part 0.
    """
    whole = turns_per_part is None
    home = F.lit(0) if whole else F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0))
    clean = turns.select(
        "conv_id",
        home.cast("long").alias("home"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        escaped(F.coalesce("role", F.lit(UNKNOWN))).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    message = F.struct("turn", "role", "text", "home")
    people = clean.groupBy(F.col("conv_id").alias("of")).agg(
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"),
        F.min(F.when(F.col("role") == SYSTEM, message)).alias("opening"),
    )
    places = F.array("home")
    if not whole:
        late = F.pmod("turn", F.lit(turns_per_part)) >= turns_per_part - context_turns
        places = F.when(late & (F.col("turn") >= F.col("home") * turns_per_part), F.array("home", F.col("home") + 1)).otherwise(places)
    parts = clean.select("conv_id", F.explode(places).alias("part"), message.alias("message")).groupBy("conv_id", "part").agg(F.collect_set("message").alias("said"))
    parts = parts.where(F.exists("said", lambda t: t["home"] == F.col("part"))).join(people, F.col("conv_id").eqNullSafe(F.col("of")))
    said = F.when(F.col("opening.home") < F.col("part"), F.array_union("said", F.array("opening"))).otherwise(F.col("said"))
    sides = parts.select("conv_id", "part", F.array_sort(said).alias("said"), F.explode("speakers").alias("speaker"))

    speaker = F.col("speaker")
    messages = F.transform(
        "said",
        lambda t: F.struct(header(t, speaker).alias("open"), F.concat(t["text"], F.lit(END)).alias("body"), ((t["role"] == speaker) & (t["home"] == F.col("part"))).alias("own")),
    )
    sides = sides.withColumn("messages", messages)
    # Where each message ends: the running sum of the lengths.
    length = lambda m: F.char_length(m["open"]) + F.char_length(m["body"])
    ends = F.aggregate(
        "messages",
        F.array().cast("array<int>"),
        lambda ends, m: F.concat(ends, F.array(F.coalesce(F.try_element_at(ends, F.lit(-1)), F.lit(0)) + length(m))),
    )
    placed = F.zip_with("messages", "ends", lambda m, end: F.struct((end - F.char_length(m["body"])).alias("start"), end.alias("end"), m["own"].alias("own")))
    own = F.filter(placed, lambda m: m["own"])
    return sides.withColumn("ends", ends).select(
        "conv_id",
        "part",
        "speaker",
        F.size(F.filter("said", lambda t: t["home"] == F.col("part"))).cast("long").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["open"], m["body"])), "").alias("rendered"),
        F.transform(own, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias("targets"),
    )


def perspective_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
