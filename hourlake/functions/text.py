"""Text helpers: place labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_slug(place: Column, country_code: Column) -> Column:
    """``place_code`` lower-cased, every run of non letters/digits as one ``_``.

    Letters and digits are Unicode-aware, so diacritics are kept:
    ``Sơn Mai`` with ``vn`` gives ``sơn_mai_vn``.  Leading and trailing
    underscores are removed.
    """
    raw = F.lower(F.concat(place, F.lit("_"), country_code))
    collapsed = F.regexp_replace(raw, r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(collapsed, r"^_+|_+$", "")
