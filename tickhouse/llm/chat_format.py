"""Chat formatting: records of unlike layouts become one chat template.

A record's nested field paths are hashed to a fingerprint, which selects a
declared mapping to canonical turns. A new layout is a new line in ``LAYOUTS``.
The template marks turns with control strings; the same strings inside a text
are escaped, so that every turn can be read back exactly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# Texts may be as long as a string can be; the reader's own limit is 20 million.
JSON_OPTIONS = {"maxStringLen": str((1 << 31) - 1)}
TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """A record layout: its field paths and the SQL that makes turns of ``record``."""
    name: str
    paths: str
    turns: str


def _field(path: str) -> str:
    return f"variant_get(record, '$.{path}', 'string')"


def _messages(path: str, role: str, text: str) -> str:
    return (f"transform(variant_get(record, '$.{path}', 'array<struct<{role}:string,`{text}`:string>>'),"
            f" m -> named_struct('role', m.{role}, 'text', m.`{text}`))")


LAYOUTS = [
    Layout("messages", "OBJECT<messages: ARRAY<OBJECT<content, role>>>", _messages("messages", "role", "content")),
    Layout("speakers", "OBJECT<conversations: ARRAY<OBJECT<from, value>>>",
           "transform(variant_get(record, '$.conversations', 'array<struct<`from`:string,value:string>>'), m -> named_struct("
           "'role', CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, 'text', m.value))"),
    Layout("prompt", "OBJECT<completion, prompt>",
           f"array(named_struct('role', 'user', 'text', {_field('prompt')}),"
           f" named_struct('role', 'assistant', 'text', {_field('completion')}))"),
    Layout("instruction", "OBJECT<input, instruction, output>",
           f"array(named_struct('role', 'system', 'text', {_field('instruction')}),"
           f" named_struct('role', 'user', 'text', {_field('input')}),"
           f" named_struct('role', 'assistant', 'text', {_field('output')}))"),
]


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, without the types of the values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9, ]*\))?", "")


def escape(text: Column) -> Column:
    """Add a backslash to everything that could be read as a control string."""
    return F.regexp_replace(text, r"<(\\*)(n?)\|", r"<\\$1$2|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(n?)\|", r"<$1$2|")


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Format JSON records: ``(id_col, layout, formatted, runs)`` per row.

    ``runs`` cuts ``formatted`` into ``(text, in_loss)``: only what assistants
    say is under the loss mask. Null roles and texts count as empty. A record
    that is null, no JSON or of an unknown layout has a null layout and null
    results. Rows that share an id are formatted one by one."""
    parsed = records.select(F.col(id_col).alias("id"), F.from_json(record_col, "variant", JSON_OPTIONS).alias("record")) \
        .withColumn("fingerprint", F.xxhash64(field_paths(F.col("record"))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for known in LAYOUTS:
        chosen = F.col("fingerprint") == F.xxhash64(F.lit(known.paths))
        layout = F.when(chosen, known.name).otherwise(layout)
        turns = F.when(chosen, F.expr(known.turns).cast(TURNS)).otherwise(turns)

    def run(text: Column, in_loss: bool | Column) -> Column:
        return F.struct(text.alias("text"), (F.lit(in_loss) if isinstance(in_loss, bool) else in_loss).alias("in_loss"))

    def turn_runs(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        header = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit("<n|")), F.lit("\n"))
        return F.array(run(header, False), run(escape(F.coalesce(turn["text"], F.lit(""))), role == "assistant"),
                       run(F.lit(END), False))

    return (parsed.select("id", layout.alias("layout"), F.flatten(F.transform(turns, turn_runs)).alias("runs"))
            .select(F.col("id").alias(id_col), "layout",
                    F.array_join(F.transform("runs", lambda r: r["text"]), "").alias("formatted"), "runs"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as ``(role, text)``, exactly as given."""
    def turn(piece: Column) -> Column:
        body = F.substring(piece, len(START) + 1, F.length(piece))
        head = F.substring_index(body, "\n", 1)
        return F.struct(unescape(F.replace(head, F.lit("<n|"), F.lit("\n"))).alias("role"),
                        unescape(F.substring(body, F.length(head) + 2, F.length(body))).alias("text"))
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def loss_text(runs: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(F.transform(F.filter(runs, lambda r: r["in_loss"]), lambda r: unescape(r["text"])), "")


def chat_digest(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Lengths and SHA-256 digests of formatted chats, read back from them:
    of all turns (role, newline, text, newline each) and of the loss text."""
    return (chats.withColumns({"turns": read_turns(F.col("formatted")), "loss": loss_text(F.col("runs"))})
            .select(id_col, F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "layout"))
