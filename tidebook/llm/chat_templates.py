"""Conversations as training texts with a loss mask, and back again, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tidebook.llm.columns import let, coalesce_empty

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, its role, ``text_start``, its text and ``turn_end``.

    Within roles and texts, backslashes are doubled and a control string gets a backslash after its first
    character. So no message can end its turn or pose as another speaker, and every one can be restored.
    The loss is taken on the texts of ``trained_roles``.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.control_strings
        if any(len(control) < 2 or _ESCAPE in control for control in controls):
            raise ValueError(
                "a control string needs at least two characters, and no backslash"
            )
        # Otherwise a control string could arise where a text meets the one next to it.
        overlapping = any(one[0] in other[1:] for one in controls for other in controls)
        if overlapping or any(
            one.startswith(other) for one, other in permutations(controls, 2)
        ):
            raise ValueError(
                "no control string may be able to begin within another, or within itself"
            )

    @property
    def control_strings(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def render(
        self, turns: DataFrame, conversation: Sequence[str], order: str
    ) -> DataFrame:
        """One row for each ``conversation`` of rows with ``role`` and ``text``, which are unique in ``order``.

        It has the formatted ``text`` and the ``loss_spans``, each with a ``start`` and an exclusive ``end`` in
        UTF-8 bytes, as byte-level tokenizers count. A null role or text is an empty one.
        """
        head = concat(
            lit(self.turn_start), self.escape("role"), lit(self.text_start)
        ).alias("head")
        is_trained = col("role").isin(*self.trained_roles).alias("is_trained")
        escaped = turns.select(
            *conversation, order, is_trained, head, self.escape("text").alias("body")
        )

        tail_bytes = len(self.turn_end.encode())
        body_bytes = octet_length("body")
        so_far = (
            Window.partitionBy(*conversation)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = (
            F.sum(octet_length("head") + body_bytes + tail_bytes).over(so_far)
            - tail_bytes
        )
        turn = struct(
            order, concat("head", "body", lit(self.turn_end)).alias("formatted")
        )
        span = when(
            col("is_trained"), struct((col("end") - body_bytes).alias("start"), "end")
        )
        return (
            escaped.withColumn("end", end)
            .groupBy(*conversation)
            .agg(
                array_join(sort_array(collect_list(turn))["formatted"], "").alias(
                    "text"
                ),
                sort_array(collect_list(span)).alias("loss_spans"),
            )
        )

    def parse(self, text: Column | str) -> Column:
        """The turns of a formatted text, as an array of ``role`` and ``text``."""

        def turn_of(piece: Column) -> Column:
            head, body = (
                substring_index(piece, self.text_start, side) for side in (1, -1)
            )
            role = substring_index(head, self.turn_start, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(body).alias("text")
            )

        return transform(
            array_remove(split(text, rf"\Q{self.turn_end}\E"), ""), turn_of
        )

    def trained_texts(self, text: Column | str, loss_spans: Column | str) -> Column:
        """What lies under the loss mask of a formatted text, as an array of the original texts."""

        def under_mask(data: Column) -> Column:
            def cut(span: Column) -> Column:
                return self.unescape(
                    substr(data, span["start"] + 1, span["end"] - span["start"]).cast(
                        "string"
                    )
                )

            return transform(loss_spans, cut)

        return let(coalesce_empty(text).cast("binary"), under_mask)

    def escape(self, text: Column | str) -> Column:
        escaped = replace(coalesce_empty(text), lit(_ESCAPE), lit(2 * _ESCAPE))
        for control in self.control_strings:
            escaped = replace(
                escaped, lit(control), lit(control[0] + _ESCAPE + control[1:])
            )
        return escaped

    @staticmethod
    def unescape(text: Column | str) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


DEFAULT_TEMPLATE = ChatTemplate()
