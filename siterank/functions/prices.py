"""Price levels 1 to 4 from the two feeds' price texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dollar-sign price texts of the API feed and their levels.
PRICE_SYMBOL_LEVELS = {"$": 1, "$$": 2, "$$$": 3, "$$$$": 4}

# Price band names of the page feed and their levels.
PRICE_BAND_LEVELS = {"Budget": 1, "Moderate": 2, "Expensive": 3, "Very Expensive": 4}

# Level of any text not listed above, null included.
DEFAULT_PRICE_LEVEL = 2


def _level(col: Column, levels: dict[str, int]) -> Column:
    expr = None
    for text, level in levels.items():
        expr = F.when(col == F.lit(text), F.lit(level)) if expr is None else expr.when(col == F.lit(text), F.lit(level))
    return expr.otherwise(F.lit(DEFAULT_PRICE_LEVEL)).cast("int")


def price_from_symbols(col: Column | str) -> Column:
    """'$'..'$$$$' to 1..4, matched exactly; anything else, null included, to 2."""
    return _level(F.col(col) if isinstance(col, str) else col, PRICE_SYMBOL_LEVELS)


def price_from_band(col: Column | str) -> Column:
    """'Budget'..'Very Expensive' to 1..4, matched exactly; anything else to 2."""
    return _level(F.col(col) if isinstance(col, str) else col, PRICE_BAND_LEVELS)
