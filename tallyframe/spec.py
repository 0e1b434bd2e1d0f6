"""Dataset facts the jobs are parameterised by.

Keys, labels, split names, header repair rule and gate bounds are not baked
into the operators; they live here so the same operators serve any extract
with the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class WarehouseSpec:
    key: str = "TransactionID"
    label: str = "isFraud"
    time: str = "TransactionDT"
    split_col: str = "dataset_split"
    flag_col: str = "has_identity"
    splits: tuple[str, ...] = ("train", "test")
    labelled_splits: tuple[str, ...] = ("train",)
    # Stored type of the three-valued label (0, 1 or NULL for unknown).
    label_type: str = "smallint"
    # Drifted identity headers: a whole name of "id-" and two digits becomes "id_" and the digits.
    id_pattern: str = r"id-([0-9]{2})"
    id_replacement: str = r"id_\1"
    canonical_id_pattern: str = r"id_[0-9]{2}"
    expected_id_columns: int = 38
    required_identity_columns: tuple[str, ...] = ("TransactionID", "DeviceType", "DeviceInfo")
    coverage_bounds: tuple[float, float] = (0.2, 0.3)
    fact_table: str = "{split}_transaction"
    side_table: str = "{split}_identity"
    types_table: str = "column_types"
    fact_source: str = "transaction"
    side_source: str = "identity"
    derived_columns: tuple[str, ...] = field(default=("hour_slot", "day_index"))

    def fact_name(self, split: str) -> str:
        return self.fact_table.format(split=split)

    def side_name(self, split: str) -> str:
        return self.side_table.format(split=split)

    def is_labelled(self, split: str) -> bool:
        return split in self.labelled_splits


DEFAULT_SPEC = WarehouseSpec()
