"""Column names that are made from data values, such as ``BP - Sys._mean``."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Label = TypeVar("Label", bound=Hashable)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def disambiguate_names(
    preferred_names: Mapping[Label, str], reserved: Iterable[str] = ()
) -> dict[Label, str]:
    """Map each label to its preferred column name, adding a hash suffix to reserved or colliding names.

    Spark resolves names case-insensitively, so ``pulse`` and ``Pulse`` can't both be columns. The lowercase
    spelling keeps its name and the others get a suffix, as in ``Pulse_1f0c9a2e``. The suffix depends only on
    the label, so it is stable across runs.
    """
    reserved_lower = {name.lower() for name in reserved}
    exact_counts = Counter(preferred_names.values())
    lowercase_counts = Counter(name.lower() for name in preferred_names.values())

    def is_available(name: str) -> bool:
        has_priority = name == name.lower() and exact_counts[name] == 1
        return name.lower() not in reserved_lower and (
            lowercase_counts[name.lower()] == 1 or has_priority
        )

    return {
        label: name if is_available(name) else f"{name}_{_short_hash(label)}"
        for label, name in preferred_names.items()
    }


def _short_hash(label: Hashable) -> str:
    return hashlib.sha256(ascii(label).encode()).hexdigest()[:8]
