"""Mapping vehicle color abbreviations to canonical color names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketflow.schemas import COLOR_ALIASES


def _lookup() -> Column:
    pairs = []
    for canonical, aliases in COLOR_ALIASES.items():
        pairs.append((canonical, canonical))
        pairs.extend((alias, canonical) for alias in aliases)
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def canonical_color(color: Column) -> Column:
    """The canonical name when the upper-cased text is a known color or alias.

    Anything else passes through unchanged, case and spaces kept; NULL stays
    NULL. The lookup is a literal map, so it is folded into the generated code.
    """
    return F.coalesce(F.try_element_at(_lookup(), F.upper(color)), color)
