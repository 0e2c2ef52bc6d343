"""Strict JSON object parsing with no limit on key length, number length or nesting depth."""

from __future__ import annotations

import json
import re

_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]++', re.DOTALL)


def top_level_fields(text: str) -> dict | None:
    """Return the top-level fields, or None if ``text`` is not exactly one JSON object.

    Only string and null values are reliably preserved. Each nested value is validated separately
    and replaced with an empty list to avoid deep recursion in the standard library parser.
    """
    stack: list[list[str]] = [[]]
    try:
        for token in _TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_tokens(stack.pop())
                stack[-1].append("[]")
        value = _parse_tokens([*stack[0], *stack[1]]) if len(stack) == 2 else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_tokens(tokens: list[str]) -> object:
    return json.loads(
        "".join(tokens), parse_int=len, parse_float=len, parse_constant=_reject_constant
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
