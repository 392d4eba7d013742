r"""Chat formatting with a grammar that reads its own output back.

A conversation is rendered as a sequence of turns::

    ### role: text</turn>
    ### role: text</turn>

The grammar is deterministic: a turn ends at the first ``</turn>`` followed by a line feed, and
its role at the first colon followed by a blank. A text or role may hold these strings itself.
Each turn is therefore rendered, parsed again and compared with its source; a turn that does not
come back identical is escaped, by one more backslash inside each control string
(``</turn>`` becomes ``</\turn>``, ``</\turn>`` becomes ``</\\turn>``), which the parser undoes.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</turn>"
LOSS_ROLE = "assistant"


def _escape(body: Column) -> Column:
    return F.regexp_replace(body, r"</(\\*)turn>", r"</\\$1turn>")


def _unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"</\\(\\*)turn>", r"</$1turn>")


def _escape_role(role: Column) -> Column:
    return F.regexp_replace(role, r":(\\*) ", r":\\$1 ")


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(role, r":\\(\\*) ", r":$1 ")


def _head(body: Column) -> Column:
    """What stands before the first colon and blank."""
    return F.substring_index(body, ": ", 1)


def parse_turn(body: Column) -> Column:
    """The (role, text) that the grammar reads from one turn without its end mark."""
    plain = _unescape(body)
    head = _head(plain)
    return F.struct(
        _unescape_role(F.substr(head, F.lit(5))).alias("role"),
        F.substr(plain, F.length(head) + F.lit(3)).alias("text"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn without its end mark, escaped only where it would not come back identical."""
    source = F.struct(role.alias("role"), text.alias("text"))
    plain = F.concat(F.lit("### "), role, F.lit(": "), text)
    escaped = _escape(F.concat(F.lit("### "), _escape_role(role), F.lit(": "), text))

    def returns(body: Column) -> Column:
        read = F.substring_index(F.concat(body, F.lit(END)), END, 1)
        return (read == body) & (parse_turn(read) == source)

    return (F.when(returns(plain), plain).when(returns(escaped), escaped)
            .otherwise(F.raise_error(F.lit("a turn does not survive its round trip"))))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` is the loss mask: the (start, end) of each assistant text in ``formatted``, in
    code points, end exclusive. Turns are ordered by turn number, ties by role and text; a null
    turn number comes first, a null role or text counts as empty, repeated rows are kept, rows
    with a null conversation id form one conversation. Other columns are ignored.
    """
    rows = turns.select(turns[conv_col].alias("conv"), turns[turn_col].alias("turn"),
                        F.coalesce(turns[role_col], F.lit("")).alias("role"),
                        F.coalesce(turns[text_col], F.lit("")).alias("text"))
    rows = rows.withColumn("body", render_turn(F.col("role"), F.col("text")))
    order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("body") + F.lit(len(END) + 1)
    start = F.coalesce(F.sum(length).over(before), F.lit(0))
    head = F.lit(len(f"### {LOSS_ROLE}: "))
    rows = rows.select(
        "conv", F.row_number().over(order).alias("position"), "body",
        F.when(F.col("role") == LOSS_ROLE,
               F.struct((start + head).alias("start"),
                        (start + F.length("body")).alias("end"))).alias("loss"))
    ordered = F.array_sort(F.collect_list(F.struct("position", "body", "loss")))
    return rows.groupBy("conv").agg(ordered.alias("turns")).select(
        F.col("conv").alias(conv_col),
        F.concat(F.array_join(F.transform("turns", lambda t: t["body"]), END + "\n"),
                 F.lit(END + "\n")).alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["loss"]),
                 lambda s: s.isNotNull()).alias("loss_spans"))


def parse_conversation(formatted: Column) -> Column:
    """The array of (role, text) that the grammar reads from a formatted conversation."""
    bodies = F.split(formatted, END + "\n")
    return F.transform(F.slice(bodies, F.lit(1), F.size(bodies) - 1), parse_turn)


def digest_conversations(turns: DataFrame, **columns: str) -> DataFrame:
    """Per conversation, what its formatted text gives back: ``n_turns``, ``turns_sha256`` over
    role, line feed, text and line feed of each turn, ``loss_chars`` and ``loss_sha256`` over the
    text under the loss mask, and ``formatted_chars``."""
    formatted = format_conversations(turns, **columns)
    conv = formatted.columns[0]
    masked = F.array_join(F.transform("loss_spans", lambda s: _unescape(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"),
        (s["end"] - s["start"]).cast("int")))), "")
    read = formatted.select(conv, F.length("formatted").cast("bigint").alias("formatted_chars"),
                            parse_conversation(F.col("formatted")).alias("turns"),
                            masked.alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conv, F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
