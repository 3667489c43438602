"""The chat template: render turns of typed content parts as text, and parse them back.

Turns are delimited by ``[INST]...[/INST]`` (user), ``<s>...</s>`` (assistant), ``[SYS]...[/SYS]``
(system) or ``[ROLE]name[SAYS]...[/ROLE]`` (other roles). Attachments become numbered placeholders
such as ``<|image_0|>``. Within text, the opening bracket of any of these is escaped as an entity.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

ASSISTANT = "assistant"

_ROLE_DELIMITERS = {
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
    "system": ("[SYS]", "[/SYS]"),
}
_ROLE_OPENS = "[ROLE]"
_ROLE_SAYS = "[SAYS]"
_ROLE_CLOSES = "[/ROLE]"
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in _ROLE_DELIMITERS.items()}
_ALL_DELIMITERS = [
    *sum(_ROLE_DELIMITERS.values(), ()),
    _ROLE_OPENS,
    _ROLE_SAYS,
    _ROLE_CLOSES,
]
_DELIMITER_PATTERN = re.compile("|".join(map(re.escape, _ALL_DELIMITERS)))

_ENTITY_BY_CHARACTER = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}
_CHARACTER_BY_ENTITY = {
    entity: character for character, entity in _ENTITY_BY_CHARACTER.items()
}
_RESERVED_PATTERN = re.compile(
    "|".join(map(re.escape, [*_ALL_DELIMITERS, "<|", *_CHARACTER_BY_ENTITY]))
)
_ENTITY_PATTERN = re.compile("|".join(_CHARACTER_BY_ENTITY))


@dataclass(frozen=True)
class TokenCosts:
    """Settings for counting the tokens that a model's encoders produce for attachments."""

    patch_pixels: int = 28
    per_audio_second: float = 25.0
    per_page: int = 256
    #: Fallback token count for an attachment whose size metadata is missing or not positive.
    unmeasured: int = 256


def escape(text: str) -> str:
    """Escape delimiters and placeholders in ``text``. ``unescape`` restores it exactly."""
    return _RESERVED_PATTERN.sub(
        lambda match: _ENTITY_BY_CHARACTER[match[0][0]] + match[0][1:], text
    )


def unescape(text: str) -> str:
    return _ENTITY_PATTERN.sub(lambda match: _CHARACTER_BY_ENTITY[match[0]], text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn. Placeholders stay in the text."""
    delimiters = _DELIMITER_PATTERN.finditer(formatted)
    for opening in delimiters:
        role = _ROLE_BY_DELIMITER.get(opening[0])
        if role is None:
            role_start = opening.end()
            opening = next(delimiters)
            role = unescape(formatted[role_start : opening.start()])
        yield role, unescape(formatted[opening.end() : next(delimiters).start()])


class TurnFormatter:
    """A visitor that renders the parts of consecutive turns as a single string."""

    def __init__(self, costs: TokenCosts):
        self._costs = costs
        self._visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        self._written: list[str] = []
        self._unescaped: list[str] = []
        self._is_learned = False
        self.length = self.turns = 0
        self.loss_spans: list[dict] = []
        self.attachments: list[dict] = []

    def text(self) -> str:
        return "".join(self._written)

    def visit_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        fallback_delimiters = (
            f"{_ROLE_OPENS}{escape(role or '')}{_ROLE_SAYS}",
            _ROLE_CLOSES,
        )
        opening, closing = _ROLE_DELIMITERS.get(role, fallback_delimiters)
        self._write(opening)
        self._is_learned = role == ASSISTANT
        for part in filter(None, parts or ()):
            self._visitors.get(part["kind"], self.visit_other)(part)
        self._end_text()
        self._write(closing)
        self.turns += 1

    def visit_text(self, part: dict) -> None:
        # Escape adjacent text parts together, since a delimiter could be split across them.
        self._unescaped.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patches = (
            max(part[dim] or 0, 0) / self._costs.patch_pixels
            for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(map(math.ceil, patches)))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio", part, (part["seconds"] or 0) * self._costs.per_audio_second
        )

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, (part["pages"] or 0) * self._costs.per_page)

    def visit_other(self, part: dict) -> None:
        self._attach("file", part, 0)

    def _attach(self, kind: str, part: dict, num_tokens: float) -> None:
        self._end_text()
        span = self._write(f"<|{kind}_{len(self.attachments)}|>")
        num_tokens = (
            math.ceil(num_tokens)
            if 0 < num_tokens < 1 << 53
            else self._costs.unmeasured
        )
        self.attachments.append(
            {"kind": kind, "uri": part["uri"], "tokens": num_tokens, **span}
        )

    def _end_text(self) -> None:
        span = self._write(escape("".join(self._unescaped)))
        self._unescaped.clear()
        if self._is_learned and span["start"] < span["end"]:
            self.loss_spans.append(span)

    def _write(self, text: str) -> dict:
        self._written.append(text)
        self.length += len(text)
        return {"start": self.length - len(text), "end": self.length}
