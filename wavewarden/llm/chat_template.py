"""Chat template that renders each turn as `<s>role<sep>text</s>`.

Control strings in a role or text are escaped with a backslash after their first character, and
backslashes are doubled. This prevents control string injection and makes parsing lossless.
"""

import re

BEGIN, SEPARATOR, END = "<s>", "<sep>", "</s>"
# This template's delimiters, plus delimiter prefixes used by other common chat templates.
CONTROL_STRINGS = (BEGIN, SEPARATOR, END, "[INST]", "[/INST]", "<|")

_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, ["\\", *CONTROL_STRINGS])))
_UNESCAPE_PATTERN = re.compile(r"\\(.)", re.S)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, body and suffix separately, so that no token spans two segments."""
    return f"{BEGIN}{escape(role)}{SEPARATOR}", escape(text), END


def parse(formatted: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the `role` and `text` of each turn."""
    turns = (
        turn.removeprefix(BEGIN).split(SEPARATOR) for turn in formatted.split(END)[:-1]
    )
    return [{"role": unescape(role), "text": unescape(text)} for role, text in turns]
