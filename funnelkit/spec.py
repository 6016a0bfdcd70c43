"""Report parameters that the original job hard-codes, gathered in one place."""

from __future__ import annotations

from dataclasses import dataclass

# Milestones in display order and the order-table column holding each one's time.
MILESTONES = ("io", "re", "ps")
MILESTONE_TS = {"io": "io_ts", "re": "re_ts", "ps": "ps_ts"}

# The nine per-site measures: all products, then core products, then alt products.
COUNT_COLS = [
    "io", "re", "ps",
    "io_core", "re_core", "ps_core",
    "io_alt", "re_alt", "ps_alt",
]
TARGET_COLS = ["target_io", "target_re", "target_ps"]
PCT_COLS = ["pct_io", "pct_re", "pct_ps"]

# Site group of the order table: branch > area (wok) > site (sto_co).
GROUP_KEYS = ["branch", "wok", "sto_co"]


@dataclass(frozen=True)
class ReportSpec:
    """What one funnel report measures.

    scope_regions: region spellings in the order table that belong to the report.
    dimension_region: the territory dimension's name for the same region.
    order_type: the order type that counts as a sale.
    alt_patterns: product-name substrings (any case) that make a product "alt".
    total_label: territory label of the scorecard's total row.
    closing_hour, closing_minute: clock time of the closing run, which reports
        the previous day.
    label_shift_hours: hours subtracted from the clock for an intraday title.
    grace_minutes: how long after midnight a day still accepts events.
    """

    scope_regions: tuple[str, ...] = ("EAST", "EAST-ALT")
    dimension_region: str = "EAST"
    order_type: str = "NEW SALES"
    alt_patterns: tuple[str, ...] = ("orbit", "eznet")
    total_label: str = "EAST"
    closing_hour: int = 8
    closing_minute: int = 15
    label_shift_hours: int = 2
    grace_minutes: int = 375

    def for_region(self, region: str, aliases: tuple[str, ...] = ()) -> "ReportSpec":
        """The same report for another dimension region and its order-table spellings."""
        return ReportSpec(
            scope_regions=(region, *aliases),
            dimension_region=region,
            order_type=self.order_type,
            alt_patterns=self.alt_patterns,
            total_label=region,
            closing_hour=self.closing_hour,
            closing_minute=self.closing_minute,
            label_shift_hours=self.label_shift_hours,
            grace_minutes=self.grace_minutes,
        )


DEFAULT_SPEC = ReportSpec()

# Region spellings that the order table uses besides the dimension's own name.
DEFAULT_REGION_ALIASES = {"EAST": ("EAST-ALT",)}
