"""The ten data quality rules for order lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from martwright.layout import HOME_COUNTRY, POSTAL_CODE_PATTERN, SOURCE_ORDER
from martwright.operators.checks import (
    Check,
    InRange,
    MatchesRegex,
    NotAllZero,
    NotBefore,
    OneOf,
    NotNull,
    FunctionalDependency,
)

# Columns required in every file, in report order.
REQUIRED_HEADERS = (
    "Order ID",
    "Order Date",
    "Ship Date",
    "Customer ID",
    "Customer Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
    "Postal Code",
    "Country",
)

# Remediation categories: how a finding is resolved.
PROGRAMMATIC = "programmatic"
EXPERT = "expert"
INVESTIGATE = "investigate"
BUSINESS = "business"


@dataclass(frozen=True)
class Rule:
    """A data quality rule, identified by ``code`` in wide-table columns and ``label`` in reports.

    ``check`` can reference the raw string columns, plus dates and measures as ``parsed_<column>``.
    It applies only to files whose header contains every column in ``needs``. A ``per_file`` rule
    reports failures at file level instead of row level.
    """

    code: str
    label: str
    handling: str | None
    description: str
    suggestion: str
    check: Check | None = None
    needs: tuple[str, ...] = ()
    per_file: bool = False


MISSING_COLUMNS = Rule(
    code="missing_columns",
    label="Missing Columns",
    handling=EXPERT,
    description="The file lacks required columns",
    suggestion="Ask a subject-matter expert to agree on one layout with the sender.",
    per_file=True,
)


@dataclass(frozen=True)
class RuleBook:
    """Validation config: required file headers and the rules evaluated on rows (``checked``)."""

    checked: tuple[Rule, ...]
    required_headers: tuple[str, ...] = REQUIRED_HEADERS
    date_formats: tuple[str, ...] = ()

    @property
    def rules(self) -> tuple[Rule, ...]:
        """All rules in report order."""
        return (MISSING_COLUMNS, *self.checked)

    @property
    def row_rules(self) -> tuple[Rule, ...]:
        """Row-level rules in report order."""
        return tuple(rule for rule in self.checked if not rule.per_file)

    @property
    def conflict_rules(self) -> tuple[Rule, ...]:
        """Row-level rules that check a functional dependency across rows, in report order."""
        return tuple(
            rule
            for rule in self.row_rules
            if isinstance(rule.check, FunctionalDependency)
        )

    @property
    def conflict_keys(self) -> tuple[str, ...]:
        """Grouping keys of the conflict rules, excluding the file and position columns."""
        keys = dict.fromkeys(
            key for rule in self.conflict_rules for key in rule.check.keys
        )
        return tuple(key for key in keys if key not in SOURCE_ORDER)


def retail_rules(
    *,
    compare_parsed_dates: bool = False,
    conflicts_across_files: bool = False,
    list_invalid_dates: bool = False,
    date_formats: Sequence[str] = (),
) -> RuleBook:
    """Build the standard rule set. Each flag makes a rule more precise than in the default reports.

    ``compare_parsed_dates`` compares ship and order dates as dates instead of as strings.
    ``conflicts_across_files`` detects conflicting customer IDs across files instead of per file.
    ``list_invalid_dates`` reports unparsable order dates per row instead of per file.
    """
    date_prefix = "parsed_" if compare_parsed_dates else ""
    scope_cols = () if conflicts_across_files else ("file_name",)
    rules = (
        Rule(
            code="bad_order_date",
            label="Invalid Data Formats",
            handling=None,
            description="An order date is missing or is not a real day in a known format.",
            suggestion="Ask the sender to export dates as yyyy-MM-dd.",
            check=NotNull("parsed_order_date"),
            needs=("Order Date",),
            per_file=not list_invalid_dates,
        ),
        Rule(
            code="zero_sales",
            label="Zero Sales and Quantity",
            handling=PROGRAMMATIC,
            description="The line sells no units for no money.",
            suggestion="Drop the line, or restore its amounts from the source system.",
            check=NotAllZero(("parsed_sales", "parsed_quantity")),
            needs=("Sales", "Quantity"),
        ),
        Rule(
            code="negative_sales",
            label="Negative Sales Values",
            handling=PROGRAMMATIC,
            description="The sales amount is below zero.",
            suggestion="Put the sign right, or leave the line out.",
            check=InRange("parsed_sales", low=0),
            needs=("Sales", "Quantity"),
        ),
        Rule(
            code="bad_discount",
            label="Unrealistic Discount Values",
            handling=PROGRAMMATIC,
            description="The discount is not a fraction from 0 to 1.",
            suggestion="Move the discount to the nearer end of that range.",
            check=InRange("parsed_discount", low=0, high=1),
            needs=("Discount",),
        ),
        Rule(
            code="bad_postal_code",
            label="Invalid Postal Codes",
            handling=PROGRAMMATIC,
            description="The postal code is missing, or is neither a ZIP nor a ZIP+4 code.",
            suggestion="Restore lost zeros and hyphens, and reject what still does not fit.",
            check=MatchesRegex("postal_code", POSTAL_CODE_PATTERN),
            needs=("Postal Code",),
        ),
        Rule(
            code="bad_country",
            label="Inconsistent Country Names",
            handling=PROGRAMMATIC,
            description=f"The country is missing, or is not written as {HOME_COUNTRY}.",
            suggestion="Map the known spellings to the standard one.",
            check=OneOf("country", (HOME_COUNTRY,)),
            needs=("Country",),
        ),
        Rule(
            code="early_shipment",
            label="Mismatched Order and Ship Dates",
            handling=INVESTIGATE,
            description="The ship date comes before the order date.",
            suggestion="Find out with the sender which of the two dates is wrong.",
            check=NotBefore(f"{date_prefix}ship_date", f"{date_prefix}order_date"),
            needs=("Order Date", "Ship Date"),
        ),
        Rule(
            code="id_conflict",
            label="Inconsistent Customer IDs",
            handling=PROGRAMMATIC,
            description="The customer's name occurs with more than one id.",
            suggestion="Give each name the id that it has most often.",
            check=FunctionalDependency(("customer_name", *scope_cols), "customer_id"),
            needs=("Customer ID", "Customer Name"),
        ),
        Rule(
            code="negative_profit",
            label="Negative Profit Values",
            handling=BUSINESS,
            description="The line was sold at a loss.",
            suggestion="Ask the business whether the loss is real, and what caused it.",
            check=InRange("parsed_profit", low=0),
            needs=("Profit",),
        ),
    )
    return RuleBook(rules, date_formats=tuple(date_formats))


RETAIL_RULES = retail_rules()
