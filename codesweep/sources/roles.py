"""Column roles: which answers are numerical, categorical, binary, in the short profile.

Roles are configuration read from a small table, one row per question.  The
spec keeps only questions present in the data, one entry per name (the
first by position when a name is listed twice).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUMERICAL = "numerical"
CATEGORICAL = "categorical"


@dataclass
class ColumnSpec:
    numerical: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    binary: list[str] = field(default_factory=list)
    selected: list[str] = field(default_factory=list)
    position: dict[str, int] = field(default_factory=dict)

    @property
    def multiclass(self) -> list[str]:
        """Categorical columns that are not binary."""
        b = set(self.binary)
        return [c for c in self.categorical if c not in b]

    @property
    def columns(self) -> list[str]:
        return sorted(set(self.numerical) | set(self.categorical), key=self.order_key)

    def order_key(self, name: str):
        return (self.position.get(name, 1 << 30), name)

    def role(self, name: str) -> str | None:
        if name in self.numerical:
            return NUMERICAL
        if name in self.categorical:
            return CATEGORICAL
        return None

    def restricted(self, names) -> ColumnSpec:
        """The spec limited to ``names`` (order kept)."""
        keep = set(names)
        return ColumnSpec([c for c in self.numerical if c in keep],
                          [c for c in self.categorical if c in keep],
                          [c for c in self.binary if c in keep],
                          [c for c in self.selected if c in keep],
                          {c: p for c, p in self.position.items() if c in keep})


def read_spec(column_roles: DataFrame, present: list[str]) -> ColumnSpec:
    """Build the spec from the roles table, keeping names present in the data."""
    first = (column_roles.groupBy("var_name")
             .agg(F.min_by(F.struct("role", "is_binary", "in_selected", "position"),
                           F.col("position")).alias("r"))
             .select("var_name", "r.*"))
    rows = first.where(F.col("var_name").isin(present)).collect()
    rows.sort(key=lambda r: (r["position"], r["var_name"]))
    spec = ColumnSpec()
    for r in rows:
        name = r["var_name"]
        spec.position[name] = int(r["position"])
        if r["role"] == NUMERICAL:
            spec.numerical.append(name)
        elif r["role"] == CATEGORICAL:
            spec.categorical.append(name)
        if r["is_binary"]:
            spec.binary.append(name)
        if r["in_selected"]:
            spec.selected.append(name)
    overlap = set(spec.numerical) & set(spec.binary)
    if overlap:
        warnings.warn(f"numerical columns flagged binary keep only codes 1 and 2: "
                      f"{sorted(overlap)}", stacklevel=2)
    return spec
