"""Transaction schema and model feature sets."""

from dataclasses import dataclass

LABEL = "isfraud"
MONEY_COLUMNS = (
    "amount",
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
TEXT_COLUMNS = ("type", "nameorig", "namedest")

# The eleven transaction fields, in CSV export column order.
FIELD_TYPES = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameorig": "string",
    "oldbalanceorg": "double",
    "newbalanceorig": "double",
    "namedest": "string",
    "oldbalancedest": "double",
    "newbalancedest": "double",
    "isfraud": "int",
    "isflaggedfraud": "int",
}
FIELDS = tuple(FIELD_TYPES)


@dataclass(frozen=True)
class Features:
    """A model's feature and label columns. The order of ``names`` breaks ties between features."""

    names: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    label: str = LABEL

    def __post_init__(self) -> None:
        if not self.names or len(set(self.names)) < len(self.names):
            raise ValueError(
                f"need at least one feature and no repeats, got {self.names}"
            )
        if not all(name.isidentifier() for name in self.columns):
            raise ValueError(
                f"column names must be plain identifiers, got {self.columns}"
            )
        if not set(self.categorical) <= set(self.names):
            raise ValueError(
                f"categorical columns {self.categorical} must be among {self.names}"
            )
        if self.label in self.names:
            raise ValueError(f"the label {self.label!r} cannot be a feature")

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categorical)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.names, self.label)


TREE_FEATURES = Features(("type", *MONEY_COLUMNS), categorical=("type",))
MONEY_FEATURES = Features(MONEY_COLUMNS)
NUMERIC_FEATURES = Features(("step", *MONEY_COLUMNS, "isflaggedfraud"))
