"""Split decimals into small integer limbs for exact vectorised arithmetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fleetmart.sources.task_files import register_pickle_by_value

register_pickle_by_value(__name__)


def decimal_to_limbs(
    values: pa.Decimal128Array, limb_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the validity mask and the unscaled integers as one row per limb, least significant first.

    Nulls become zero. Only the top limb of the full 128-bit value is signed, and high-order rows that
    are all zero are omitted.
    """
    is_valid = values.is_valid().to_numpy(zero_copy_only=False)
    num_limbs = 128 // limb_bits
    raw_limbs = np.frombuffer(
        values.buffers()[1],
        f"<u{limb_bits // 8}",
        num_limbs * len(values),
        16 * values.offset,
    )
    limbs = raw_limbs.reshape(-1, num_limbs) * is_valid[:, None]
    if limbs[:, -1].any():
        signed_limbs = limbs.T.astype(np.int64, order="C")
        signed_limbs[-1] = limbs[:, -1].view(f"<i{limb_bits // 8}")
        return is_valid, signed_limbs
    while num_limbs > 1 and not limbs[:, num_limbs - 1].any():
        num_limbs -= 1
    return is_valid, limbs[:, :num_limbs].T.astype(np.int64, order="C")
