"""Chat formatting: conversations become training windows of turns, with loss spans.

A window holds at most ``WINDOW_TOKENS``: the conversation's system turn, up to ``HISTORY_TOKENS`` of
turns repeated from before, and new turns.  Prefix sums of the turns' tokens place every turn on a line,
which is cut into equal cells somewhat shorter than the room for new turns.  The turns that start in a
cell are one window.  If the last of them reaches so far into the next cell that it would not fit, it
gets a window of its own.  Turns are never split, so only a window whose one new turn is too long by
itself, or whose system turn leaves no room, exceeds the limit.

Tokens can be given per turn.  Without them every byte counts as one, which no byte-level vocabulary
exceeds.

Only assistant turns that are new in a window are under the loss mask; a repeated one was a
target before.  The formatted text is ``<turn ROLE>TEXT</turn>`` per turn, one per line.  In
roles and texts ``\\``, ``<`` and ``>`` are escaped, so no text can open or close a turn, and
``unescape`` restores them exactly.

Rows are ordered by turn; ties by role and text, null turn numbers first.  Null roles and texts
read as empty.  Rows with a null conversation id form one conversation.  Everything runs on
DataFrame functions, and long conversations are summed in blocks of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 8192
HISTORY_TOKENS = 1024
BLOCK_TURNS = 256
# What stands for the characters of the template inside roles and texts.
ESCAPES = [("\\", "\\s"), ("<", "\\l"), (">", "\\g")]
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"
TURN = r"<turn ([^>]*)>([^<]*)</turn>"


def escape(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def opening(role: Column) -> Column:
    return F.concat(F.lit("<turn "), escape(role), F.lit(">"))


def formatted_turn(role: Column, text: Column) -> Column:
    return F.concat(opening(role), escape(text), F.lit("</turn>\n"))


def placed(turns: DataFrame, tokens: str | None = None) -> DataFrame:
    """Number the turns of each conversation and give the tokens before each.

    ``tokens`` names a column with the tokens of each text; marks and escapes are added to it.
    """
    size = F.octet_length(formatted_turn(F.col("role"), F.col("text")))
    if tokens:
        size = F.coalesce(F.greatest(F.col("given"), F.lit(0)) + size - F.octet_length("text"), size)
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        (F.col(tokens) if tokens else F.lit(None)).cast("long").alias("given"),
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    rows = (rows.withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS),
                                                F.lit(-2 ** 62)))
            .withColumn("tokens", size.cast("long")).drop("given"))
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("nth", F.count(F.lit(1)).over(in_block))
            .withColumn("upto", F.sum("tokens").over(in_block)))
    in_order = Window.partitionBy("conv_id").orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = (F.col("nth") == 1) & (F.col("role") == SYSTEM_ROLE)
    blocks = (rows.groupBy("conv_id", "block")
              .agg(F.sum("tokens").alias("total"), F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.max(F.when(opens, F.col("tokens"))), F.lit(0)).alias("system"))
              .withColumn("tokens_before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
              .withColumn("turns_before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
              .withColumn("all_tokens", F.sum("total").over(Window.partitionBy("conv_id")))
              .withColumn("system_tokens", F.first("system").over(in_order))
              .select(F.col("conv_id").alias("__conv"), F.col("block").alias("__block"),
                      "tokens_before", "turns_before", "all_tokens", "system_tokens"))
    end = F.col("tokens_before") + F.col("upto")
    return (rows.join(blocks, F.col("conv_id").eqNullSafe(F.col("__conv"))
                      & (F.col("block") == F.col("__block")))
            .select("conv_id", "role", "text", (F.col("turns_before") + F.col("nth") - 1)
                    .alias("position"), (end - F.col("tokens")).alias("start"), end.alias("end"),
                    "all_tokens", "system_tokens"))


def in_windows(turns: DataFrame, window_tokens: int, history_tokens: int) -> DataFrame:
    """Placed turns, once per window that may show them, with ``home``, the one where they are new.

    Cell ``k`` gives window ``2k``; a last turn that does not fit gives window ``2k + 1``.
    """
    room = F.greatest(window_tokens - history_tokens - F.col("system_tokens"), F.lit(window_tokens // 4))
    beyond = F.floor(room / 4)
    rows = turns.withColumn("beyond", beyond).withColumn("width", room - beyond)
    rows = rows.withColumn("cell", F.floor(F.col("start") / F.col("width")))
    alone = F.col("end") > (F.col("cell") + 1) * F.col("width") + F.col("beyond")
    cell = Window.partitionBy("conv_id", "cell")
    rows = (rows.withColumn("home", 2 * F.col("cell") + alone.cast("long"))
            .withColumn("cell_end", F.max("end").over(cell))
            .withColumn("alone_start", F.max(F.when(alone, F.col("start"))).over(cell)))
    following = F.floor(F.col("cell_end") / F.col("width"))
    last = 2 * F.floor(F.col("all_tokens") / F.col("width")) + 1
    near_end = (following > F.col("cell")) & (F.col("start") >= F.col("cell_end") - history_tokens)
    before_alone = (F.col("home") % 2 == 0) & (F.col("start") >= F.col("alone_start") - history_tokens)
    shown = F.when(is_system(), F.sequence(F.col("home"), last)).otherwise(F.array_compact(F.array(
        F.col("home"), F.when(before_alone, F.col("home") + 1),
        F.when(near_end, 2 * following), F.when(near_end, 2 * following + 1))))
    return rows.withColumn("window", F.explode(shown))


def is_system() -> Column:
    return (F.col("position") == 0) & (F.col("role") == SYSTEM_ROLE)


def format_windows(turns: DataFrame, window_tokens: int = WINDOW_TOKENS,
                   history_tokens: int = HISTORY_TOKENS, tokens: str | None = None) -> DataFrame:
    """One row per window: conv_id, window (rising, with gaps), formatted, repeated (turns seen in
    earlier windows) and loss_spans (code points of ``formatted``, starts from 0, ends exclusive)."""
    if not 0 <= 16 * history_tokens <= 3 * window_tokens:
        raise ValueError("history may take three sixteenths of a window at most")
    copies = in_windows(placed(turns, tokens), window_tokens, history_tokens)
    new = F.col("home") == F.col("window")
    turn = F.struct(
        "position", "start", formatted_turn(F.col("role"), F.col("text")).alias("formatted"),
        F.length(opening(F.col("role"))).alias("body_start"),
        F.length(escape(F.col("text"))).alias("body_length"), new.alias("new"),
        is_system().alias("system"), (new & (F.col("role") == TARGET_ROLE)).alias("target"))
    first_new = F.array_min(F.transform(F.filter("t", lambda t: t["new"]), lambda t: t["start"]))
    windows = (copies.groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("t"))
               .withColumn("first_new", first_new).where("first_new IS NOT NULL")
               .withColumn("t", F.filter("t", lambda t: t["new"] | t["system"] | (
                   t["start"] >= F.col("first_new") - history_tokens))))
    # Where each turn begins in the window: lengths of those before it, summed up.
    begins = F.aggregate("t", F.array(F.lit(0)), lambda sums, t: F.concat(
        sums, F.array(F.element_at(sums, -1) + F.length(t["formatted"]))))
    spans = F.transform(F.filter(F.arrays_zip("t", "begins"), lambda z: z["t"]["target"]),
                        lambda z: F.struct(
                            (z["begins"] + z["t"]["body_start"]).alias("start"),
                            (z["begins"] + z["t"]["body_start"] + z["t"]["body_length"])
                            .alias("end")))
    return windows.withColumn("begins", begins).select(
        "conv_id", "window", F.array_join(F.transform("t", lambda t: t["formatted"]), "")
        .alias("formatted"), F.size(F.filter("t", lambda t: ~t["new"])).alias("repeated"),
        spans.alias("loss_spans"))


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its loss text, parsed from the windows."""
    def parsed(group: int) -> Column:
        return F.regexp_extract_all("formatted", F.lit(TURN), F.lit(group))

    fresh = F.col("repeated") + 1
    each = (windows.withColumn("roles", parsed(1)).withColumn("texts", parsed(2))
            .select(
        "conv_id", "window", F.length("formatted").alias("chars"),
        (F.size("roles") - F.col("repeated")).alias("turns"),
        F.array_join(F.transform(
            F.slice(F.arrays_zip("roles", "texts"), fresh, F.size("roles")),
            lambda t: F.concat(unescape(t["roles"]), F.lit("\n"), unescape(t["texts"]),
                               F.lit("\n"))), "").alias("turn_text"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
            F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "").alias("loss_text")))
    whole = each.groupBy("conv_id").agg(
        F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turn_text", "loss_text"))).alias("w"))
    turn_text, loss_text = (F.array_join(F.col(f"w.{c}"), "") for c in ("turn_text", "loss_text"))
    return whole.select(
        "conv_id", "n_turns", F.sha2(turn_text.cast("binary"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text.cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
