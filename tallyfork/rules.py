"""Business rules configuration for the reporting jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

Rewrites = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Rules:
    """Accounting rules for one restaurant chain, passed to operators as an argument."""

    time_zone: str = "Europe/Berlin"
    # Fact tables start on this local date; audits cover all dates.
    reporting_start: date = date(2023, 1, 1)

    # Order statuses, highest priority first. An order is reported under the highest-priority status it ever had.
    status_priority: tuple[str, ...] = (
        "Delivered",
        "Auto Finalized",
        "In Delivery",
        "Ready For Pickup",
        "Prepared",
        "Preparing",
        "Accepted",
        "Platform Parsed",
        "New",
        "Scheduled",
        "Cancel",
        "Canceled",
        "Failed Resolved",
        "Failed",
        "Delivery Cancelled",
        "Manual Retry",
        "Failed Cancel",
    )
    duplicate_status: str = "Duplicate"
    completed_statuses: tuple[str, ...] = ("Delivered", "Auto Finalized")
    cancelled_statuses: tuple[str, ...] = ("Cancel", "Canceled", "Delivery Cancelled")
    failed_statuses: tuple[str, ...] = (
        "Failed",
        "Failed Resolved",
        "Failed Cancel",
        "Manual Retry",
    )
    # Jobs that read raw statuses treat an order as lost if its status contains one of these keywords.
    lost_keywords: tuple[str, ...] = ("cancel", "failed")

    # An order is assigned keyword_brand if its first brand (falling back to its location) contains the keyword.
    brand_keyword: str = "beast"
    keyword_brand: str = "Beast"
    default_brand: str = "House"

    # Strip umlauts to match the spelling in the location alias table.
    location_folds: Rewrites = (("ö", "o"), ("ü", "u"))
    # Sales channels that are reported under another name.
    channel_renames: Rewrites = (("TakeAway Com", "Lieferando"),)
    # Product name rewrites, applied in this order after the encoding repair. The first four normalize
    # spellings; the others remove commas that would split one product into two basket lines.
    phrase_rewrites: Rewrites = (
        ("Stck", "Stack"),
        ("Kse", "Cheese"),
        ("HOT HOT HOT", "Hot"),
        (" Hot Hot Hot", "Hot"),
        ("Mayonnaise, 17ml", "Mayonnaise 17ml"),
        ("Mayo, 50ml", "Mayo 50ml"),
        ("Sauce, 50ml", "Sauce 50ml"),
        ("Cola 0,5l", "Cola 0.5l"),
        ("Salsa, 30ml", "Salsa 30ml"),
        ("Italien,", "Italien"),
    )
    # (regex, canonical spelling) pairs for terms in product names.
    term_spellings: Rewrites = (("(?i)plant[- ]based", "Plant-Based"),)

    # Valid product codes start with one of code_prefixes; any other code is replaced with missing_code.
    code_prefixes: tuple[str, ...] = ("P", "M")
    product_prefix: str = "P"
    modifier_prefix: str = "M-"
    missing_code: str = "Missing"

    # The balancing line reconciles the sum of an order's lines with its subtotal.
    balancing_code: str = "x-xx-xxxx-x"
    balancing_name: str = "Balancing Item"
    balancing_index: int = 500

    # Lines with these names are size modifiers, merged into the preceding product in this order.
    sizes: tuple[str, ...] = ("Regular", "Large")
    # Catalog classes that get their own revenue column in the order fact table.
    revenue_classes: tuple[str, ...] = ("Food", "Dessert", "Drink")

    # Opt-in alternatives to the default rules that understate or overstate amounts.
    apply_item_exclusions: bool = False
    keep_unknown_status: bool = False
    price_by_occurrence: bool = False
    keep_unmapped_products: bool = False
    missing_tip_is_zero: bool = False

    @property
    def revenue_columns(self) -> dict[str, str]:
        """Mapping from each order fact revenue column to the catalog class it sums."""
        return {f"{name.lower()}_aov": name for name in self.revenue_classes}

    @classmethod
    def from_settings(cls, settings: dict[str, Any]) -> Rules:
        """Build rules from parsed TOML; omitted settings keep their defaults."""
        return cls(
            **{name: _lists_to_tuples(value) for name, value in settings.items()}
        )


def _lists_to_tuples(value: Any) -> Any:
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULT_RULES = Rules()
