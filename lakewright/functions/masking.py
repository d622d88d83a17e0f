"""Masking functions for PII.

Each function takes and returns a SQL string expression, so the same definition works in ``F.expr``,
stored views and named SQL functions. Lengths are measured in code points, and nulls are preserved.
"""

from __future__ import annotations


def mask_email(address: str) -> str:
    """Show the first and last character of the local part: ``tovik@x.test`` → ``t****k@x.test``.

    The result is one character longer than the address, and a local part of one or two characters
    remains readable. Text without an ``@`` shrinks to its first and last character. Where that
    reveals too much, use :func:`hide_local_part`.
    """
    at_pos = f"instr({address}, '@')"
    return f"left({address}, 1) || repeat('*', {at_pos} - 2) || substr({address}, {at_pos} - 1)"


def mask_email_local_part(address: str) -> str:
    """Mask everything before the first ``@``, or the entire string if there is none."""
    mask_length = f"length(substring_index({address}, '@', 1))"
    return f"repeat('*', {mask_length}) || substr({address}, {mask_length} + 1)"


def keep_last(text: str, shown: int = 2) -> str:
    """Mask all but the last ``shown`` characters. Shorter values are unchanged."""
    return f"lpad(right({text}, {shown}), length({text}), '*')"


def keep_first(text: str, shown: int = 2) -> str:
    """Mask all but the first ``shown`` characters. Shorter values are unchanged."""
    return f"rpad(left({text}, {shown}), length({text}), '*')"
