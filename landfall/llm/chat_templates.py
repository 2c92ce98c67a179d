"""Chat templates and helpers for locating each turn in the rendered text.

A template is any function from turns to text. Templates are treated as black boxes, so a model's own template
can be used unmodified.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


Template = Callable[[Sequence[Turn]], str]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_CHATML_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\([\\|n])")


def escape(text: str) -> str:
    """Escape special tokens by inserting a backslash, and double any existing backslashes."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse :func:`escape` and the escaping of newlines in roles."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def chatml(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping roles and text so that they cannot inject turn delimiters."""
    return "".join(
        f"{TURN_START}{escape(role).replace('\n', r'\n')}\n{escape(text)}{TURN_END}"
        for role, text in turns
    )


def parse_chatml(rendered: str) -> list[Turn]:
    """Parse the output of :func:`chatml` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _CHATML_TURN_PATTERN.findall(rendered)
    ]


class TurnSpan(NamedTuple):
    """A turn's code point offsets, with and without markup. Ends are exclusive and unknown offsets are None."""

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class Layout(NamedTuple):
    """Rendered text, its turn spans, and the index of the first turn that changed earlier output, if any."""

    text: str
    turns: list[TurnSpan]
    rewritten_at: int | None


def compute_layout(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> Layout:
    """Compute turn spans by rendering successive prefixes of a conversation and taking the text each one appends.

    If a rendering does not start with the previous one, the template rewrites earlier output, for instance by
    dropping earlier reasoning. The incremental spans are then invalid for the final text, so ``start`` and ``end``
    are None for every turn and the text spans are located in the final rendering instead.

    Args:
        template: The function to render with.
        turns: The turns to render and locate.
        context: Earlier turns that are passed to the template but excluded from the output.
    """
    all_turns = [*context, *turns]
    context_text = template(context) if context else ""
    rendered, offsets = context_text, []
    for i in range(len(context), len(all_turns)):
        extended = template(all_turns[: i + 1])
        if not extended.startswith(rendered):
            return _compute_rewritten_layout(
                template, all_turns, len(context), context_text, i - len(context)
            )
        offsets.append(
            (
                len(rendered),
                len(extended),
                *_find_text_span(template, all_turns[: i + 1], i, extended),
            )
        )
        rendered = extended
    return Layout(
        rendered[len(context_text) :],
        _shift_spans(turns, offsets, len(context_text)),
        None,
    )


def _compute_rewritten_layout(
    template: Template,
    all_turns: list[Turn],
    n_context: int,
    context_text: str,
    rewritten_at: int,
) -> Layout:
    rendered = template(all_turns)
    shift = _common_prefix_length(context_text, rendered)
    offsets = [
        (None, None, *_find_text_span(template, all_turns, i, rendered))
        for i in range(n_context, len(all_turns))
    ]
    return Layout(
        rendered[shift:],
        _shift_spans(all_turns[n_context:], offsets, shift),
        rewritten_at,
    )


def _shift_spans(
    turns: Sequence[Turn], offsets: list[tuple], shift: int
) -> list[TurnSpan]:
    return [
        TurnSpan(
            turn.role,
            *(None if offset is None else offset - shift for offset in turn_offsets),
        )
        for turn, turn_offsets in zip(turns, offsets, strict=True)
    ]


def _find_text_span(
    template: Template, turns: list[Turn], index: int, rendered: str
) -> tuple[int | None, int | None]:
    """Locate a turn's text by substituting two different placeholders and comparing the renderings."""
    probe_a, probe_b = (
        template(
            [*turns[:index], turns[index]._replace(text=text), *turns[index + 1 :]]
        )
        for text in "01"
    )
    start = _common_prefix_length(probe_a, probe_b)
    prefix = probe_a[:start]
    suffix = probe_a[start + 1 :]
    affixes_match = rendered.startswith(prefix) and rendered.endswith(suffix, start)
    if probe_a == probe_b or suffix != probe_b[start + 1 :] or not affixes_match:
        return None, None
    return start, len(rendered) - len(suffix)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if left.startswith(right[low:middle], low)
            else (low, middle - 1)
        )
    return low
