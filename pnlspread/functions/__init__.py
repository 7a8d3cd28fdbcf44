"""Column-level helpers: exact decimals, key normalisation, checked broadcasts."""

from pnlspread.functions.decimals import (
    dec,
    exact_share,
    half_up,
    share_via_28,
    spread,
    spread_cents,
    zero,
)
from pnlspread.functions.sizing import sized_broadcast
from pnlspread.functions.text import fund_key, names_contain, squeeze_spaces

__all__ = [
    "dec",
    "exact_share",
    "fund_key",
    "half_up",
    "names_contain",
    "share_via_28",
    "sized_broadcast",
    "spread",
    "spread_cents",
    "squeeze_spaces",
    "zero",
]
