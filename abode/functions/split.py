"""Deterministic train/holdout split by a hash of the listing id."""

from pyspark.sql import Column, functions as F

# The split is keyed by this seed text and cut at this 4-hex-digit prefix, so
# about a fifth (0x3333 / 0x10000) of listings land in the holdout split.
SPLIT_SEED = "123"
HOLDOUT_BELOW = "3333"


def split_digest(id_col: str | Column = "listing_id", seed: str = SPLIT_SEED) -> Column:
    """md5 hex digest of ``'<seed>:' || id`` in decimal."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))


def holdout_flag(
    id_col: str | Column = "listing_id",
    seed: str = SPLIT_SEED,
    below: str = HOLDOUT_BELOW,
) -> Column:
    """True for holdout rows: the digest's first four hex digits sort below ``below``.

    The assignment depends only on the id, never on order or partitioning.
    """
    return F.substring(split_digest(id_col, seed), 1, len(below)) < F.lit(below)
