"""Mappings from chat record layouts to conversation turns. Paths are dot-separated field names."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    struct,
    transform,
    try_variant_get,
    when,
)


@dataclass(frozen=True)
class Said:
    """A single turn with a fixed ``role``, whose text joins the ``required`` and ``optional`` fields with blank lines.

    A turn with no required fields is omitted if its text is empty.
    """

    role: str
    required: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def turns(self, record: Column) -> Column:
        fields = (
            nullif(_text(record, path), lit(""))
            for path in self.required + self.optional
        )
        turns = array(_turn(lit(self.role), concat_ws("\n\n", *fields)))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class MessageSource:
    """Extracts a turn from the ``role`` and ``text`` fields of each object in the array ``within``, or of the record itself.

    If ``part`` is set, the text may be an array of objects that each hold one line in that field.
    ``aliases`` maps source role names to canonical ones.
    """

    role: str
    text: str
    within: str | None = None
    part: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        paths = ((self.within, self.role), (self.within, self.text, self.part))
        return tuple(".".join(filter(None, segments)) for segments in paths)

    def turns(self, record: Column) -> Column:
        return transform(
            elements(_get_field(record, self.within)) if self.within else array(record),
            self._turn,
        )

    def _turn(self, message: Column) -> Column:
        role = _text(message, self.role)
        text = _text(message, self.text)
        if self.part:
            parts = try_variant_get(message, f"$.{self.text}", "array<variant>")
            text = coalesce(
                array_join(transform(parts, lambda part: _text(part, self.part)), "\n"),
                text,
            )
        return _turn(
            coalesce(
                *(when(role == alias, name) for alias, name in self.aliases.items()),
                role,
            ),
            text,
        )


@dataclass(frozen=True)
class ChatLayout:
    name: str
    sources: tuple[Said | MessageSource, ...]

    @property
    def required(self) -> list[str]:
        return [path for source in self.sources for path in source.required]

    def fields_among(self, field_names: Collection[str]) -> set[str]:
        """Return the top-level ``field_names`` this layout reads, or an empty set if a required field is missing."""
        required_fields = {path.partition(".")[0] for path in self.required}
        optional_fields = {
            path.partition(".")[0]
            for source in self.sources
            if isinstance(source, Said)
            for path in source.optional
        }
        return (
            (required_fields | optional_fields).intersection(field_names)
            if required_fields.issubset(field_names)
            else set()
        )

    def turns(self, record: Column) -> Column:
        return concat(*(source.turns(record) for source in self.sources))


_SYSTEM_SOURCE = Said("system", optional=("system", "system_prompt"))
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_answer_layout(
    prompt_field: str, answer_field: str, *context_fields: str
) -> ChatLayout:
    return ChatLayout(
        f"{prompt_field}_{answer_field}",
        (
            _SYSTEM_SOURCE,
            Said("user", (prompt_field,), context_fields),
            Said("assistant", (answer_field,)),
        ),
    )


# Order matters: a record uses the first layout whose required paths are all present.
LAYOUTS = (
    ChatLayout("turn_row", (MessageSource("role", "text"),)),
    ChatLayout("message_row", (MessageSource("role", "content"),)),
    ChatLayout(
        "message_parts",
        (
            _SYSTEM_SOURCE,
            MessageSource("role", "content", within="messages", part="text"),
        ),
    ),
    ChatLayout(
        "messages",
        (_SYSTEM_SOURCE, MessageSource("role", "content", within="messages")),
    ),
    ChatLayout(
        "content_parts",
        (
            _SYSTEM_SOURCE,
            MessageSource(
                "role", "parts", within="contents", part="text", aliases=_ROLE_ALIASES
            ),
        ),
    ),
    ChatLayout(
        "speaker_list",
        (
            _SYSTEM_SOURCE,
            MessageSource(
                "from", "value", within="conversations", aliases=_ROLE_ALIASES
            ),
        ),
    ),
    _prompt_answer_layout("instruction", "output", "input"),
    _prompt_answer_layout("instruction", "response", "context"),
    _prompt_answer_layout("prompt", "completion"),
    _prompt_answer_layout("prompt", "response"),
    _prompt_answer_layout("question", "answer", "context"),
)


def elements(value: Column) -> Column:
    """Return the elements of an array variant, or wrap any other variant in a single-element array."""
    return coalesce(try_variant_get(value, "$", "array<variant>"), array(value))


def _get_field(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "variant")


def _text(record: Column, path: str) -> Column:
    return try_variant_get(record, f"$.{path}", "string")


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
