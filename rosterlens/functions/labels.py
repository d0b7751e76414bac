"""Labels that arrive in several spellings, brought to one standard spelling."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# In the order of a day; after Night comes the next day's Morning.
SHIFT_TYPES = ("Morning", "Evening", "Night")
CONTRACT_TYPES = ("Full-Time", "Contract", "Part-Time")


def bare(c: Column | str) -> Column:
    """A label without its spaces, hyphens and ASCII upper case."""
    return F.translate(c, ascii_uppercase + " -", ascii_lowercase)


def _lookup(key: Column, values: dict) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), key)


def standard_label(c: Column | str, labels: tuple[str, ...]) -> Column:
    """The label of ``labels`` that equals ``c`` but for spaces, hyphens and ASCII case; else ``c`` without outer spaces."""
    known = {label.lower().replace("-", "").replace(" ", ""): label for label in labels}
    return F.coalesce(_lookup(bare(c), known), F.trim(c))


def known_shift_type(c: Column | str) -> Column:
    """The standard shift type, with ASCII case and outer spaces ignored; NULL for any other label."""
    folded = F.translate(F.trim(c), ascii_uppercase, ascii_lowercase)
    return _lookup(folded, {label.lower(): label for label in SHIFT_TYPES})


def shift_order(c: Column | str) -> Column:
    """0, 1 or 2: the place of a standard shift type in its day."""
    return _lookup(F.col(c) if isinstance(c, str) else c, {label: i for i, label in enumerate(SHIFT_TYPES)})
