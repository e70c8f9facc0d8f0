"""Detection rules for credential parts: identifiers, secrets and endpoints."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_MIN_ENTROPY_BITS_PER_CHAR = 3.7
_MIN_CLASS_TRANSITION_RATE = 0.35
# Placeholder values used instead of real secrets in examples and templates.
_PLACEHOLDERS = {
    "changeme",
    "example",
    "false",
    "none",
    "null",
    "redacted",
    "todo",
    "true",
}


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of credential part.

    Matches are leftmost and non-overlapping, and those rejected by ``accepts`` are dropped.

    A rule without ``needs`` is strong: its matches are always reported. A match of a weak rule is only a candidate,
    reported if a nearby part has one of the roles in ``needs``.

    ``pattern`` must be compatible with both ``re`` and RE2. The span is the named group ``part`` if present, otherwise
    the whole match. If ``is_setting`` is true, a match covers a setting name and a prefix of its value; the rest of
    the value may contain any characters.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool
    is_setting: bool = False

    @cached_property
    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


def _assignment_pattern(name_pattern: str, value_pattern: str) -> str:
    """Build a regex for an assignment whose name matches ``name_pattern``, in full or as a suffix after ``_``."""
    return rf"""(?i)(?:\b|_)(?:{name_pattern})["']?[ \t]*[:=][ \t]*["']?({value_pattern})"""


def _has_long_value(match: re.Match) -> bool:
    return len(match[2]) >= 6


def _has_real_value(match: re.Match) -> bool:
    return match[1].lower() not in _PLACEHOLDERS and len(set(match[1])) > 1


def _looks_random(match: re.Match) -> bool:
    """Return whether the match resembles a generated key.

    It must have high Shannon entropy and switch frequently among uppercase letters, lowercase letters and digits.
    """
    token = match[0]
    char_classes = [
        (char.isupper(), char.isdigit()) for char in token if char.isalnum()
    ]
    transitions = sum(
        prev != curr for prev, curr in zip(char_classes, char_classes[1:])
    )
    entropy = -sum(
        count / len(token) * math.log2(count / len(token))
        for count in Counter(token).values()
    )
    return (
        len(set(char_classes)) == 3
        and transitions >= _MIN_CLASS_TRANSITION_RATE * len(token)
        and entropy >= _MIN_ENTROPY_BITS_PER_CHAR
    )


STRONG_RULES = (
    Rule(
        "assign",
        SECRET,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=_has_long_value,
        is_setting=True,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", SECRET, r"[0-9a-f]{24,}"),
)

WEAK_RULES = (
    Rule(
        "password",
        SECRET,
        _assignment_pattern(
            "password|passwd|passphrase|pass|pwd|secret|(?:secret|access|private|account|auth)_?key",
            r"""[^\s"',;&<>{}\[\]$%][^\s"',;&<>]{2,}""",
        ),
        needs=(IDENTIFIER, ENDPOINT),
        accepts=_has_real_value,
        is_setting=True,
    ),
    Rule(
        "random",
        SECRET,
        r"[A-Za-z0-9+/_-]{24,}={0,2}",
        needs=(IDENTIFIER,),
        accepts=_looks_random,
    ),
    Rule(
        "url_password",
        SECRET,
        r"://[^\s/:@]*:(?P<part>[^\s/@<{$\[][^\s/@]*)@",
        needs=(IDENTIFIER, ENDPOINT),
        accepts=_has_real_value,
    ),
    Rule(
        "user",
        IDENTIFIER,
        _assignment_pattern(
            "user(?:_?name|_?id)?|uid|login|account(?:_?name|_?sid)?|(?:client|app|key)_?id",
            r"[\w.@+-]{2,}",
        ),
        needs=(SECRET,),
    ),
    Rule("url_user", IDENTIFIER, r"://(?P<part>[^\s/:@]+):[^\s/@]+@", needs=(SECRET,)),
    Rule("session", IDENTIFIER, r"ASIA[A-Z0-9]{16}\b", needs=(SECRET,)),
    Rule(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint", r"[\w-][\w.:/-]*\w"),
        needs=(SECRET,),
    ),
    Rule(
        "url_host",
        ENDPOINT,
        r"://(?:[^\s/@]*@)?(?P<part>[\w-]+(?:\.[\w-]+)*(?::[0-9]+)?)",
        needs=(SECRET,),
    ),
)

RULES = STRONG_RULES + WEAK_RULES
