"""Formatting conversations of any known layout for chat training.

Records arrive as VARIANT values: messages with roles, prompt and response pairs,
instructions with inputs. The hash of a record's nested field paths (its schema
fingerprint) selects a declarative mapping to canonical turns. Turns are then
written with control strings around them, with the spans that count for the loss.

Everything here is DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role string, text string>>"

# Field paths of a record's layout (fields in alphabetical order) and the turns in it.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>":
        "transform(variant_get(record, '$.messages', 'array<struct<role string, content string>>'), "
        "m -> struct(m.role as role, m.content as text))",
    "OBJECT<messages: ARRAY<OBJECT<role, text>>>":
        "variant_get(record, '$.messages', 'array<struct<role string, text string>>')",
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>":
        "transform(variant_get(record, '$.conversations', 'array<struct<`from` string, value string>>'), "
        "m -> struct(case m.`from` when 'human' then 'user' when 'gpt' then 'assistant' else m.`from` end as role, m.value as text))",
    "OBJECT<completion, prompt>":
        "array(struct('user' as role, variant_get(record, '$.prompt', 'string') as text), "
        "struct('assistant' as role, variant_get(record, '$.completion', 'string') as text))",
    "OBJECT<prompt, response>":
        "array(struct('user' as role, variant_get(record, '$.prompt', 'string') as text), "
        "struct('assistant' as role, variant_get(record, '$.response', 'string') as text))",
    "OBJECT<instruction, output>":
        "array(struct('user' as role, variant_get(record, '$.instruction', 'string') as text), "
        "struct('assistant' as role, variant_get(record, '$.output', 'string') as text))",
    "OBJECT<input, instruction, output>":
        "array(struct('user' as role, concat_ws('\\n\\n', variant_get(record, '$.instruction', 'string'), "
        "nullif(variant_get(record, '$.input', 'string'), '')) as text), "
        "struct('assistant' as role, variant_get(record, '$.output', 'string') as text))",
}

TURN_START, TURN_END = "<s>", "</s>"
# Control strings of this template and of the instruction markers that tokenizers know.
# Inside a text each gets one more backslash after its bracket, so none is left as it was
# and removing one backslash restores every text, including texts with backslashes there.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def layout(record: Column) -> Column:
    """The nested field paths of a VARIANT record, without value types."""
    return F.regexp_replace(F.schema_of_variant(record), r"(: )?\b(STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))(?=[,>]|$)", "")


def canonical_turns(records: DataFrame) -> DataFrame:
    """Adds ``fingerprint`` and ``turns`` to rows with a VARIANT column ``record``.

    A null text or role counts as empty. A layout without a mapping leaves
    ``turns`` null, so its fingerprint can be reported and a mapping added.
    """
    known = records.withColumn("fingerprint", F.xxhash64(layout(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(paths)), F.expr(mapping)).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return known.withColumn("turns", filled)


def message_records(rows: DataFrame) -> DataFrame:
    """One ``record`` of messages per ``conv_id`` from rows of ``conv_id, turn, role, text``.

    Rows are ordered by turn, null first; rows with the same turn by role and text.
    """
    by_turn = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(by_turn, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("messages"))).alias("record"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def format_turns(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds ``formatted`` and ``loss_spans`` to rows with ``turns``.

    A turn is ``<s>``, its role (URL-encoded), a line break, its escaped text and
    ``</s>``. ``loss_spans`` holds ``start`` (characters before it) and ``length``
    of each text of ``trained_role`` within ``formatted``.
    """
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained")))
    written = conversations.withColumn("_parts", parts)
    spans = f"""
        aggregate(_parts, struct(0 as at, cast(array() as array<struct<start int, length int>>) as spans),
          (a, p) -> struct(
            a.at + char_length(p.head) + char_length(p.body) + {len(TURN_END)} as at,
            if(p.trained, array_append(a.spans, struct(a.at + char_length(p.head) as start, char_length(p.body) as length)),
               a.spans) as spans)).spans"""
    whole = F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    return written.withColumns({"formatted": whole, "loss_spans": F.expr(spans)}).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, exactly as they were."""
    ended = F.split(formatted, TURN_END)
    return F.transform(F.slice(ended, 1, F.greatest(F.size(ended) - 1, F.lit(0))), lambda t: F.struct(
        F.url_decode(F.substring_index(F.substr(t, F.lit(len(TURN_START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats each conversation and describes what can be read back from the output.

    ``turns_sha256`` covers role, line break, text and line break of each turn,
    ``loss_sha256`` the text under the loss mask.
    """
    done = format_turns(canonical_turns(message_records(rows))).select("conv_id", "formatted", "loss_spans")
    read = done.select("conv_id", read_turns(F.col("formatted")).alias("_turns"), F.char_length("formatted").alias("_chars"),
                       trained_text(F.col("formatted"), F.col("loss_spans")).alias("_trained"))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("_trained").cast("long").alias("loss_chars"), F.sha2("_trained", 256).alias("loss_sha256"),
        F.col("_chars").cast("long").alias("formatted_chars"))
