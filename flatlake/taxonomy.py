"""Town classification by maturity and region."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatlake.frames import collect_at_most

UNCATEGORIZED = "Uncategorized"
MAX_RULES = 10_000

# Singapore's public-housing towns: name, maturity and planning region.
TOWN_RULES = (
    ("ANG MO KIO", "Mature", "North-East"),
    ("BEDOK", "Mature", "East"),
    ("BISHAN", "Mature", "Central"),
    ("BUKIT BATOK", "Non-Mature", "West"),
    ("BUKIT MERAH", "Mature", "Central"),
    ("BUKIT PANJANG", "Non-Mature", "West"),
    ("BUKIT TIMAH", "Mature", "Central"),
    ("CENTRAL AREA", "Mature", "Central"),
    ("CHOA CHU KANG", "Non-Mature", "West"),
    ("CLEMENTI", "Mature", "West"),
    ("GEYLANG", "Mature", "Central"),
    ("HOUGANG", "Non-Mature", "North-East"),
    ("JURONG EAST", "Non-Mature", "West"),
    ("JURONG WEST", "Non-Mature", "West"),
    ("KALLANG/WHAMPOA", "Mature", "Central"),
    ("MARINE PARADE", "Mature", "Central"),
    ("PASIR RIS", "Mature", "East"),
    ("PUNGGOL", "Non-Mature", "North-East"),
    ("QUEENSTOWN", "Mature", "Central"),
    ("SEMBAWANG", "Non-Mature", "North"),
    ("SENGKANG", "Non-Mature", "North-East"),
    ("SERANGOON", "Mature", "North-East"),
    ("TAMPINES", "Mature", "East"),
    ("TENGAH", "Non-Mature", "West"),
    ("TOA PAYOH", "Mature", "Central"),
    ("WOODLANDS", "Non-Mature", "North"),
    ("YISHUN", "Non-Mature", "North"),
)


class Taxonomy:
    """Classify towns using (town, maturity, region) rules. Matching is exact; a town's first rule takes precedence.

    Rules compile to CASE expressions, so classification needs no join and is unaffected by data skew.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]] = TOWN_RULES):
        self._maturities: dict[str, str] = {}
        self._regions: dict[str, str] = {}
        for town, maturity, region in rules:
            self._maturities.setdefault(town, maturity)
            self._regions.setdefault(town, region)

    @classmethod
    def from_frame(cls, rules_df: DataFrame) -> Taxonomy:
        """Read the rules from a configuration table."""
        return cls(
            collect_at_most(
                rules_df.select("town", "maturity", "region"), MAX_RULES, "town rules"
            )
        )

    @property
    def towns(self) -> list[str]:
        return sorted(self._regions)

    def towns_in(self, *regions: str) -> list[str]:
        return [town for town in self.towns if self._regions[town] in regions]

    def knows(self, town: Column) -> Column:
        """Return a boolean column indicating whether ``town`` has a rule (false for null)."""
        return town.isNotNull() & town.isin(self.towns)

    def maturity(self, town: Column) -> Column:
        return _classify_town(town, self._maturities)

    def region(self, town: Column) -> Column:
        return _classify_town(town, self._regions)


def _classify_town(town: Column, label_by_town: dict[str, str]) -> Column:
    towns_by_label = defaultdict(list)
    for name, label in label_by_town.items():
        towns_by_label[label].append(name)
    cases = [F.when(town.isin(names), label) for label, names in towns_by_label.items()]
    return F.coalesce(*cases, F.lit(UNCATEGORIZED))


DEFAULT_TAXONOMY = Taxonomy()
