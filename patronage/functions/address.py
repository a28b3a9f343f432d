"""Parsing of free-text Chinese addresses with the group's prefix rules.

Both parsers are native column expressions (``instr`` / ``substr`` work on
Unicode code points), so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .constants import MUNICIPALITIES

# Markers tried in priority order by the locality parser: city, district,
# county, town.
LOCALITY_MARKERS = ("市", "区", "县", "镇")


def _null() -> Column:
    return F.lit(None).cast("string")


def _prefix_through(text: Column, pos: Column) -> Column:
    """``text`` up to and including character ``pos`` (1-based)."""
    return text.substr(F.lit(1), pos)


def address_city(address: Column) -> Column:
    """City of an address.

    A municipality prefix (北京市, 重庆市, 天津市, 上海市) gives the text after
    it through the first 区, the prefix alone when no 区 follows, or the
    prefix when nothing follows. Otherwise the text through the first 市
    with anything through its first 省 removed; NULL when there is no 市 or
    it is the first character.
    """
    municipal = F.lit(False)
    for name in MUNICIPALITIES:
        municipal = municipal | address.startswith(F.lit(name))
    prefix_len = 3
    head = address.substr(1, prefix_len)
    rest = address.substr(F.lit(prefix_len + 1), F.length(address))
    district = F.instr(rest, "区")
    municipal_city = (F.when(F.length(address) == prefix_len, head)
                      .when(district > 0, _prefix_through(rest, district))
                      .otherwise(head))
    city_pos = F.instr(address, "市")
    through_city = _prefix_through(address, city_pos)
    province_pos = F.instr(through_city, "省")
    after_province = through_city.substr(province_pos + 1, F.length(through_city))
    general_city = (F.when(city_pos <= 1, _null())
                    .when(province_pos > 0, after_province)
                    .otherwise(through_city))
    return (F.when(address.isNull(), _null())
            .when(municipal, municipal_city)
            .otherwise(general_city))


def address_locality(address: Column) -> Column:
    """Prefix through the first marker of 市, 区, 县, 镇 (tried in that order).

    A marker that is absent or is the first character is skipped; NULL when
    no marker qualifies.
    """
    options = []
    for marker in LOCALITY_MARKERS:
        pos = F.instr(address, marker)
        options.append(F.when(pos > 1, _prefix_through(address, pos)))
    return F.coalesce(*options)
