"""Conversations as training windows of limited length.

A conversation longer than the token budget is cut between turns. The running total of its tokens
tells where: turns that end within the same multiple of the capacity form a span, and a turn that
crosses into the next multiple joins the span before it if both fit, or else stands alone. A turn
longer than the capacity is never cut and has a window of its own. Each window shows the system turn,
some turns of history that come right before its span, and the span. Only assistant texts in the span
are trained on, so every assistant text counts once, however often it is shown.

A window reads ``### role:``, a new line, the text and ``</turn>`` for each turn. Where a text itself
has these marks, they are escaped with a backslash (``\\\\b`` backslash, ``\\\\t`` end of turn, ``\\\\h``
start of a heading, ``\\\\c`` a colon in a role), which ``read_turns`` and ``trained_texts`` undo.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Tokens of a window, and how many of them history may take.
BUDGET = 1024
HISTORY = 128

HEADING, END = "### ", "</turn>\n"
#: Marks and their escapes. A backslash is escaped first and read back last.
ESCAPES = [("\\", "\\b"), ("</turn>", "\\t"), ("### ", "\\h")]
ROLE_ESCAPES = [*ESCAPES, (":", "\\c")]


def escape(text: Column, escapes: list[tuple[str, str]] = ESCAPES) -> Column:
    for mark, code in escapes:
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for mark, code in reversed(ROLE_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(mark))
    return text


def count_tokens(text: Column) -> Column:
    """Words and single punctuation marks, an estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]")) + 4


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``window`` (in order of the conversation), ``text``, ``n_repeated`` (turns at
    the start that an earlier window has trained on or shown as its own) and ``loss_spans``, the first
    character and length of each trained text. Turns are ordered by number, and equal numbers by role
    and text; repeated rows are turns like others. A null role or text counts as empty. The first turn
    is the system turn if its role says so; later ones are ordinary turns. The system turn's tokens and
    the history come off the budget, of which at least a quarter is left to new turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = Window.partitionBy("conv_id")
    ordered = one.orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = rows.withColumn("n", F.row_number().over(ordered)).withColumn("tokens", count_tokens(F.col("text")).cast("long"))
    rows = rows.withColumn("system", (F.col("n") == 1) & (F.col("role") == "system"))

    new = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    rows = rows.withColumn("stop", F.sum(new).over(one.orderBy("n"))).withColumn("start", F.col("stop") - new)
    room = F.lit(budget - history) - F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(one)
    rows = rows.withColumn("room", F.greatest(room, F.lit(max(budget // 4, 1))))
    rows = rows.withColumn("block", F.expr("start div room"))
    opens = F.min(F.when(~F.col("system"), F.col("start"))).over(Window.partitionBy("conv_id", "block"))
    alone = (F.expr("(stop - 1) div room") > F.col("block")) & (F.col("stop") - opens > F.col("room"))
    rows = rows.withColumn("window", F.when(~F.col("system"), F.col("block") * 2 + F.when(alone, 1).otherwise(0)))

    before = F.lag("window").over(one.orderBy("n"))
    rows = rows.withColumn("opened", F.when(~before.eqNullSafe(F.col("window")), F.col("window")))
    later = F.collect_list("opened").over(one.orderBy("start").rangeBetween(1, history)) if history else F.array().cast("array<bigint>")
    rows = rows.withColumn("later", later).withColumn("every", F.collect_list("opened").over(one))
    every = F.when(F.size("every") > 0, F.array_sort("every")).otherwise(F.array(F.lit(0).cast("long")))
    shown = F.when(F.col("system"), every).otherwise(F.concat(F.array("window"), "later"))
    rows = rows.select("conv_id", "n", "role", "text", F.posexplode(shown).alias("nth", "window"))

    head = F.concat(F.lit(HEADING), escape(F.col("role"), ROLE_ESCAPES), F.lit(":\n"))
    rows = rows.withColumn("head", head).withColumn("body", escape(F.col("text")))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))
    upto = F.sum(F.length("piece")).over(Window.partitionBy("conv_id", "window").orderBy("n"))
    trained = F.struct((upto - F.length("body") - len(END)).alias("first"), F.length("body").cast("long").alias("length"))
    rows = rows.withColumn("trained", F.when((F.col("nth") == 0) & (F.col("role") == "assistant"), trained))
    pieces = F.array_sort(F.collect_list(F.struct("n", "piece")))
    return rows.groupBy("conv_id", "window").agg(
        F.array_join(F.transform(pieces, lambda x: x["piece"]), "").alias("text"),
        F.count_if(F.col("nth") > 0).alias("n_repeated"),
        F.array_sort(F.collect_list("trained")).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The turns that a window shows, as ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, ":\n", 1)
        body = F.substr(piece, F.length(role) + 3)
        return F.struct(unescape(F.substr(role, F.lit(len(HEADING) + 1))).alias("role"), unescape(body).alias("text"))

    pieces = F.split(text, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def trained_texts(text: Column, loss_spans: Column) -> Column:
    """What the loss covers in a window, as it was before formatting."""
    return F.transform(loss_spans, lambda x: unescape(F.substr(text, (x["first"] + 1).cast("int"), x["length"].cast("int"))))


def summarise_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back, one row per conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of each turn's role and text, a new line after
    both), ``loss_chars`` and ``loss_sha256`` of the trained texts, ``formatted_chars`` and ``n_windows``.
    Equal digests before and after formatting show that nothing was lost, changed or trained on twice.
    """
    turns = read_turns(F.col("text"))
    new = F.slice(turns, F.col("n_repeated").cast("int") + 1, F.size(turns))
    rows = windows.select(
        "conv_id",
        F.length("text").cast("long").alias("chars"),
        F.size(new).cast("long").alias("n_turns"),
        F.struct(
            "window",
            F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            F.array_join(trained_texts(F.col("text"), F.col("loss_spans")), "").alias("loss"),
        ).alias("part"),
    )
    rows = rows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
        F.array_sort(F.collect_list("part")).alias("parts"),
    )
    loss = F.array_join("parts.loss", "")
    return rows.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
