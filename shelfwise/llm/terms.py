"""Texts as terms: runs of ASCII letters and digits and of any characters beyond ASCII."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shelfwise.llm.words import text_bytes

_INSIDE = np.zeros(256, bool)
_INSIDE[48:58] = _INSIDE[65:91] = _INSIDE[97:123] = _INSIDE[128:] = True
_TERM_BYTES = np.where(_INSIDE, np.arange(256), 32).astype(np.uint8)


def only_terms(texts: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """``texts`` with a space for each byte outside terms, so that words are terms; a null text is empty."""
    offsets, data = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_TERM_BYTES[data]))
