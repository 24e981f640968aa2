"""Batches of texts in parts of bounded size, so that what is made of them fits in memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once, unless one text is longer.
AT_ONCE = 4 << 20


def parts(texts: pa.Array) -> list[slice]:
    """Where to cut ``texts`` into runs of about ``AT_ONCE`` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1).tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(cuts, cuts[1:]) if end > start]
