"""Encoders of the raw venue ``attributes`` map.

Matching is exact and case-sensitive. A null or empty map, a missing key and any unlisted value
give the encoder's default, so a venue record always yields a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(attrs: Column, key: str, codes: dict[str, int], default: int) -> Column:
    value = F.try_element_at(attrs, F.lit(key))
    expr = None
    for text, code in codes.items():
        expr = (F.when if expr is None else expr.when)(value == F.lit(text), F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")


# Codes of the HasTV attribute.
HAS_TV_CODES = {"True": 1, "False": -1}
# Codes of the NoiseLevel attribute.
NOISE_LEVEL_CODES = {"quiet": 1, "average": 2, "loud": 3, "very_loud": 4}
# Codes of the RestaurantsGoodForGroups attribute.
GOOD_FOR_GROUPS_CODES = {"True": 1, "False": -1}
# Codes of the RestaurantsPriceRange2 attribute; text matching, not a number cast.
PRICE_RANGE_CODES = {"1": 1, "2": 2, "3": 3, "4": 4}
# Codes of the WiFi attribute.
WIFI_CODES = {"free": 1, "no": -1}


def encode_has_tv(attrs: Column) -> Column:
    """HasTV: 'True' 1, 'False' -1, otherwise 0."""
    return _encode(attrs, "HasTV", HAS_TV_CODES, 0)


def encode_noise_level(attrs: Column) -> Column:
    """NoiseLevel: quiet 1, average 2, loud 3, very_loud 4, otherwise 2."""
    return _encode(attrs, "NoiseLevel", NOISE_LEVEL_CODES, 2)


def encode_good_for_groups(attrs: Column) -> Column:
    """RestaurantsGoodForGroups: 'True' 1, 'False' -1, otherwise 0."""
    return _encode(attrs, "RestaurantsGoodForGroups", GOOD_FOR_GROUPS_CODES, 0)


def encode_price_range(attrs: Column) -> Column:
    """RestaurantsPriceRange2: the texts '1'..'4' give 1..4, otherwise 2."""
    return _encode(attrs, "RestaurantsPriceRange2", PRICE_RANGE_CODES, 2)


def encode_wifi(attrs: Column) -> Column:
    """WiFi: free 1, no -1, otherwise 0."""
    return _encode(attrs, "WiFi", WIFI_CODES, 0)
