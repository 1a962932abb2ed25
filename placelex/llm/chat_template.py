"""Chat template that delimits conversation turns: ``[ROLE]user[/ROLE]Hello</s>``.

A control string inside a role or text is escaped with a backslash after its first character, so it
cannot be parsed as a delimiter. An already escaped string gets another backslash, which makes
escaping reversible.
"""

import re

ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
TURN_END = "</s>"
# The template's delimiters, plus special tokens used by common tokenizers and base models.
CONTROL_STRINGS = (
    ROLE_OPEN,
    ROLE_CLOSE,
    TURN_END,
    "<s>",
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)


def _compile_control_pattern(escape_pattern: str) -> re.Pattern:
    """Compile a regex matching a control string's first character, then ``escape_pattern``."""
    return re.compile(
        "|".join(
            rf"{re.escape(token[0])}{escape_pattern}(?=\\*{re.escape(token[1:])})"
            for token in CONTROL_STRINGS
        )
    )


_UNESCAPED = _compile_control_pattern("")
_ESCAPED = _compile_control_pattern(r"\\")
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (ROLE_OPEN, ROLE_CLOSE, TURN_END))), re.DOTALL
)


def escape(text: str) -> str:
    return _UNESCAPED.sub(lambda match: match[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: match[0][0], text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, escaped text and suffix. Tokens must not cross their boundaries."""
    return f"{ROLE_OPEN}{escape(role)}{ROLE_CLOSE}", escape(text), TURN_END


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(conversation)
    ]
