"""Terms of a text: runs of ASCII letters, digits and all characters beyond ASCII, A-Z folded."""

from __future__ import annotations

import numpy as np

_IS_TERM = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
NOT_TERMS = ~_IS_TERM
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if _IS_TERM[c] else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of UTF-8 text in order; null has none."""
    return (text or b"").translate(_FOLDED).split()
