"""Business rules for converting receipt lines into transfers."""

from dataclasses import dataclass
from decimal import Decimal
from typing import Literal, get_args

Rounding = Literal["truncate", "half_up"]
ZeroOverride = Literal["fallback", "exclude"]


@dataclass(frozen=True)
class Rules:
    """Configuration for the transfer plan.

    Attributes:
        zero_override: whether an item percentage of exactly zero falls back to the group's or excludes the item.
        rounding: the mode used to round allocations to six decimal places and pack sizes to integers.
        outer_threshold: the fraction of an outer pack above which loose units are rounded up to outer packs.
        unit_type: the type of the unit assignments that define packs; `P` is purchasing.
        inner_mark: the letter that identifies a unit code as an inner pack.
        outer_mark: the letter that identifies a unit code as an outer pack.
    """

    zero_override: ZeroOverride = "fallback"
    rounding: Rounding = "truncate"
    outer_threshold: Decimal = Decimal("0.7")
    unit_type: str = "P"
    inner_mark: str = "I"
    outer_mark: str = "Y"

    def __post_init__(self) -> None:
        if self.zero_override not in get_args(ZeroOverride):
            raise ValueError(
                f"zero_override must be one of {get_args(ZeroOverride)}, not {self.zero_override!r}"
            )
        if self.rounding not in get_args(Rounding):
            raise ValueError(
                f"rounding must be one of {get_args(Rounding)}, not {self.rounding!r}"
            )
        if not isinstance(self.outer_threshold, Decimal) or self.outer_threshold < 0:
            raise ValueError(
                "outer_threshold must be a Decimal of at least 0; a float would not compare exactly"
            )


DEFAULT_RULES = Rules()
