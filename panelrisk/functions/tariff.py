"""Claim taxonomy and the average cost of each claim group."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelrisk.names import NO_CLAIM, UNKNOWN

# Lowercase sentinel values that mean "no claim".
NO_CLAIM_TEXTS = ["", "nan", "none", "noclaim"]


@dataclass(frozen=True)
class ClaimGroup:
    """A claim category with its lowercase match keywords, average cost and share of all claims."""

    name: str
    keywords: tuple[str, ...]
    price: float
    share: float


@dataclass(frozen=True)
class ClaimCostSchedule:
    """Claim groups in order of precedence: a claim type maps to the first group with a matching keyword."""

    groups: tuple[ClaimGroup, ...]

    @property
    def prices(self) -> dict[str, float]:
        """Prices by group name. Unrecognised claims use the share-weighted mean."""
        weighted_mean = sum(g.price * g.share for g in self.groups) / sum(
            g.share for g in self.groups
        )
        return {**{g.name: float(g.price) for g in self.groups}, UNKNOWN: weighted_mean}

    def group_of(self, normalized_type: Column) -> Column:
        """Map a trimmed, lowercase claim type to its group. Keywords match as substrings, even inside words."""
        group_name = F.when(
            normalized_type.isNull() | normalized_type.isin(NO_CLAIM_TEXTS), NO_CLAIM
        )
        for group in self.groups:
            group_name = group_name.when(
                reduce(or_, map(normalized_type.contains, group.keywords)), group.name
            )
        return group_name.otherwise(UNKNOWN)

    def price_of(self, group: Column) -> Column:
        """Look up the price of a group returned by :meth:`group_of`."""
        price = F.when(group == NO_CLAIM, 0.0)
        for name, amount in self.prices.items():
            price = price.when(group == name, amount)
        return price


# The insurer's claim groups: name, keywords, average cost in dollars, percentage of all claims.
DEFAULT_COST_SCHEDULE = ClaimCostSchedule(
    (
        ClaimGroup("falls", ("fall",), 3500, 13),
        ClaimGroup("medication errors", ("medication",), 5000, 10),
        ClaimGroup("wounds / pressure injuries", ("pressure", "wound"), 4000, 7),
        ClaimGroup(
            "return-to-hospital (rth) events", ("rth", "return", "hospital"), 20000, 7
        ),
        ClaimGroup("elopement / wandering", ("elop", "wander"), 2500, 5),
        ClaimGroup("altercations", ("altercation", "fight"), 2500, 2),
    )
)
