"""Licence signature rules, loaded from ``signatures.txt``, which also documents their syntax."""

from dataclasses import dataclass
from enum import IntEnum
from importlib import resources


class Priority(IntEnum):
    """How strongly a match identifies a licence. When matches overlap, the higher priority takes precedence."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    TEXT = 4
    VETO = 5


CONFIDENCE = {
    Priority.HINT: 0.3,
    Priority.FAMILY: 0.7,
    Priority.NAME: 0.9,
    Priority.TEXT: 1.0,
}

_PATTERN_MACROS = {"LICENSE": "licen[sc]e", "V": "(?:version |ver |v |v)?"}


@dataclass(frozen=True)
class Signature:
    """A licence detection rule. A ``pinned`` signature emits its label even if another match suppresses it."""

    label: str
    keyword: str
    pattern: str
    priority: Priority
    pinned: bool = False


def parse_signatures(text: str) -> list[Signature]:
    signatures, section = [], "name"
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            for macro, expansion in _PATTERN_MACROS.items():
                pattern = pattern.replace(macro, expansion)
            pinned = section == "pinned"
            priority = Priority.NAME if pinned else Priority[section.upper()]
            signatures.append(Signature(label, keyword, pattern, priority, pinned))
    return signatures


SIGNATURES = parse_signatures(
    (resources.files(__package__) / "signatures.txt").read_text(encoding="utf-8")
)
