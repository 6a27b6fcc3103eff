"""Render canonical turns as training text with a loss mask, and parse them back, using only Spark SQL."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsense.llm.frames import column


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `start`, its role, `separator`, its text and `end`.

    Roles and texts are escaped so they cannot inject these delimiters or the `reserved` tokens: a backslash
    is inserted after each token's first character, and existing backslashes are doubled. `unescape` reverses this.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        delimiters = (self.start, self.separator, self.end)
        if any(
            len(token) < 2 or "\\" in token for token in (*delimiters, *self.reserved)
        ):
            raise ValueError(
                "control strings have two characters or more, and no backslash"
            )
        suffixes = tuple(
            delimiter[i:] for delimiter in delimiters for i in range(1, len(delimiter))
        )
        has_overlap = any(delimiter.startswith(suffixes) for delimiter in delimiters)
        if has_overlap or sum(
            delimiter in other for delimiter in delimiters for other in delimiters
        ) > len(delimiters):
            raise ValueError("the marks must not overlap or contain each other")

    def format(
        self, conversations: DataFrame, *, turns_column: str = "turns"
    ) -> DataFrame:
        """Add `formatted` and `loss_spans`, the half-open code point ranges of the text to train on.

        Spans are ordered, one per turn of a trained role, and exclude delimiters. A null role or text is treated
        as empty. An empty turns array gives an empty string, and a null array gives null. Requires no shuffle.
        """

        def render_turn(turn: Column) -> Column:
            role, text = (
                F.coalesce(turn[name], F.lit("")) for name in ("role", "text")
            )
            return F.struct(
                F.concat(
                    F.lit(self.start), self.escape(role), F.lit(self.separator)
                ).alias("head"),
                self.escape(text).alias("body"),
                role.isin(*self.trained_roles).alias("trained"),
            )

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(turn["head"])
            end = start + F.length(turn["body"])
            extended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["trained"], extended).otherwise(acc["spans"])
            return F.struct((end + len(self.end)).alias("length"), spans.alias("spans"))

        turns = F.transform(column(turns_column), render_turn)
        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        rendered = F.transform(
            turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit(self.end))
        )
        return conversations.withColumns(
            {
                "formatted": F.array_join(rendered, ""),
                "loss_spans": F.aggregate(turns, initial, accumulate_spans)["spans"],
            }
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(rendered: Column) -> Column:
            header, text = (
                F.split_part(rendered, F.lit(self.separator), F.lit(part))
                for part in (1, 2)
            )
            role = F.substr(header, F.lit(len(self.start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated without a separator and unescaped."""
        parts = F.transform(
            spans,
            lambda span: F.substring(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(parts, ""))

    def escape(self, text: Column) -> Column:
        control_tokens = (self.start, self.separator, self.end, *self.reserved)
        patterns = [
            r"\\",
            *(
                f"{re.escape(token[0])}(?={re.escape(token[1:])})"
                for token in control_tokens
            ),
        ]
        first_characters = re.escape(
            "".join(sorted({"\\", *(token[0] for token in control_tokens)}))
        )
        return F.regexp_replace(
            text, f"(?=[{first_characters}])(?:{'|'.join(patterns)})", r"$0\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")
