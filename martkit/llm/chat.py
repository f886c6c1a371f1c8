"""Training samples from conversations of any number of parties, by built-in functions alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martkit.operators.dedup import number_rows
from martkit.operators.skew import lookup_join

UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """A message is ``begin``, its header, a line break, its text, ``end`` and another line break."""

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """The text with a blank inside each marker, so that no speaker can forge a message."""
        for marker in (self.begin, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_participant(
    turns: DataFrame,
    speaker: str = "role",
    system: str = "system",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, who is the assistant while the others are named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the ``speaker`` column, in which ``system`` is no
    participant. The result has ``conv_id``, ``part``, ``perspective``, ``n_turns``, the rendered ``text``
    and its mask: ``loss_spans`` lists the code points from ``start`` to before ``end`` that the assistant
    wrote, end markers included.

    A sample holds its whole conversation, however long, as part 0. For samples too large for one row,
    ``turns_per_part`` delivers them in parts numbered from 0. Every participant gets every part, so that
    joined in order they are the whole sample. A conversation with only system turns has a null
    perspective and no spans.

    Turns are ordered by number, nulls last, then by speaker and text, and repeated rows stay. A null
    speaker is 'unknown', a null text is empty, rows without a ``conv_id`` form one conversation, and
    other columns are ignored.
    """
    cleaned = turns.select(
        "conv_id",
        "turn",
        coalesce(col(speaker).cast("string"), lit(UNKNOWN_SPEAKER)).alias("speaker"),
        template.defused(coalesce("text", lit(""))).alias("text"),
    )
    numbered = number_rows(
        cleaned, ["conv_id"], [asc_nulls_last("turn"), asc("speaker"), asc("text")]
    )
    part = (
        lit(0).cast("long")
        if turns_per_part is None
        else floor((col("row_num") - 1) / turns_per_part)
    )
    parts = _collect_turns(numbered.withColumn("part", part), system, template)
    if turns_per_part is None:
        participants = array_remove(array_distinct("turns.speaker"), system)
        return _render(
            parts.withColumn("perspective", explode_outer(participants)), template
        )
    speakers = cleaned.filter(col("speaker") != system).select(
        "conv_id", col("speaker").alias("perspective")
    )
    rotated = lookup_join(
        parts, speakers.distinct(), ["conv_id"], nulls_equal=True, skewed_like=cleaned
    )
    return _render(rotated, template)


def _collect_turns(
    numbered: DataFrame, system: str, template: ChatTemplate
) -> DataFrame:
    """Each part's ``turns`` in order, with the ``header`` and ``end`` offset they have when nobody is the assistant."""
    name = regexp_replace(template.defused(col("speaker")), r"\s", "_")
    role = when(col("speaker") == system, "system").otherwise(
        concat(lit("user name="), name)
    )
    so_far = (
        Window.partitionBy("conv_id", "part")
        .orderBy("row_num")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        numbered.withColumn("header", concat(lit(template.begin), role, lit("\n")))
        .withColumn(
            "end",
            F.sum(length("header") + length("text") + len(template.end) + 1).over(
                so_far
            ),
        )
        .groupBy("conv_id", "part")
        .agg(
            sort_array(
                collect_list(struct("row_num", "speaker", "header", "text", "end"))
            ).alias("turns")
        )
    )


def _render(rotated: DataFrame, template: ChatTemplate) -> DataFrame:
    """The text and mask of ``turns`` as ``perspective`` sees them, at a cost in proportion to their length."""
    own_header = f"{template.begin}assistant\n"

    def is_own(turn: Column) -> Column:
        return turn["speaker"].eqNullSafe(col("perspective"))

    def message(turn: Column) -> Column:
        header = when(is_own(turn), own_header).otherwise(turn["header"])
        return concat(header, turn["text"], lit(f"{template.end}\n"))

    def span(turn: Column, own_before: Column) -> Column:
        # Each of the assistant's messages so far has swapped the same header for its own.
        end = (
            turn["end"]
            - 1
            + (own_before + 1) * (len(own_header) - length(turn["header"]))
        )
        return struct(
            (end - length(turn["text"]) - len(template.end)).alias("start"),
            end.alias("end"),
        )

    return rotated.select(
        "conv_id",
        "part",
        "perspective",
        size("turns").cast("long").alias("n_turns"),
        array_join(transform("turns", message), "").alias("text"),
        transform(F.filter("turns", is_own), span).alias("loss_spans"),
    )
