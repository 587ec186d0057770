"""Column definitions, schemas and source ordering for order lines."""

# Header row of an order file, in canonical column order.
HEADERS = (
    "Row ID",
    "Order ID",
    "Order Date",
    "Ship Date",
    "Ship Mode",
    "Customer ID",
    "Customer Name",
    "Segment",
    "Country",
    "City",
    "State",
    "Postal Code",
    "Region",
    "Product ID",
    "Category",
    "Sub-Category",
    "Product Name",
    "Sales",
    "Quantity",
    "Discount",
    "Profit",
)

DATA_COLUMNS = tuple(
    header.lower().replace(" ", "_").replace("-", "_") for header in HEADERS
)
COLUMN_TO_HEADER = dict(zip(DATA_COLUMNS, HEADERS))

DATE_COLUMNS = ("order_date", "ship_date")
MEASURE_COLUMNS = ("sales", "quantity", "discount", "profit")

# Unique key of a line, and the sort order that defines "first" and "last" throughout.
SOURCE_ORDER = ("file_name", "row_pos")

LINE_COLUMNS = (*SOURCE_ORDER, *DATA_COLUMNS)

# Types of the non-string columns after parsing.
PARSED_TYPES = dict.fromkeys(DATE_COLUMNS, "date") | dict.fromkeys(
    MEASURE_COLUMNS, "double"
)

_TEXT_TYPES = dict.fromkeys(LINE_COLUMNS, "string") | {"row_pos": "bigint"}
LINE_SCHEMA = ", ".join(map(" ".join, _TEXT_TYPES.items()))
TYPED_LINE_SCHEMA = ", ".join(map(" ".join, (_TEXT_TYPES | PARSED_TYPES).items()))

HOME_COUNTRY = "United States"
UNKNOWN_NAME = "Unknown"

# Matches a ZIP or ZIP+4 code. Accepts any Unicode decimal digits.
POSTAL_CODE_PATTERN = r"\A\p{Nd}{5}(?:-\p{Nd}{4})?\z"
