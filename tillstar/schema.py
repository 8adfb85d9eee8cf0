"""Table definitions and relationships for the sales star schema and its source feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
MONEY = DecimalType(18, 4)
WIDE_MONEY = DecimalType(28, 4)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout. The first column is the intended primary key.

    ``derived`` amounts may be computed by division, so they can need more precision than ``MONEY``.
    """

    name: str
    description: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()

    def as_stored(self) -> TableSpec:
        """Return this spec with derived columns widened to read any stored copy of the table."""
        fields = [
            StructField(f.name, WIDE_MONEY) if f.name in self.derived else f
            for f in self.schema
        ]
        return replace(self, schema=StructType(fields))

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]


def _build_schema(*required: str, **types: DataType) -> StructType:
    return StructType(
        [StructField(name, t, name not in required) for name, t in types.items()]
    )


def _column_types(table: TableSpec) -> dict[str, DataType]:
    return {field.name: field.dataType for field in table.schema}


GEOGRAPHY_COLUMNS = ("country", "region", "state", "city", "postal_code", "market")

DIM_DATE = TableSpec(
    "dim_date",
    "Every day of the reporting period, with its calendar and fiscal attributes",
    _build_schema(
        "date_key",
        date_key=DATE,
        day_of_week=TEXT,
        day_name=TEXT,
        day_of_month=INTEGER,
        month_number=INTEGER,
        month_name=TEXT,
        quarter_number=INTEGER,
        year_number=INTEGER,
        is_weekend=BOOLEAN,
        fiscal_year=INTEGER,
    ),
)

DIM_LOCATIONS = TableSpec(
    "dim_locations",
    "Places that orders are shipped to",
    _build_schema(
        "location_key", location_key=TEXT, **dict.fromkeys(GEOGRAPHY_COLUMNS, TEXT)
    ),
)

DIM_PRODUCTS = TableSpec(
    "dim_products",
    "Articles on sale, with their category, cost and list price",
    _build_schema(
        "product_key",
        product_key=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        sub_category=TEXT,
        unit_cost=MONEY,
        standard_price=MONEY,
    ),
    derived=("unit_cost", "standard_price"),
)

DIM_CUSTOMERS = TableSpec(
    "dim_customers",
    "Customers as they are today, without history",
    _build_schema(
        "customer_key",
        customer_key=TEXT,
        customer_id=TEXT,
        customer_name=TEXT,
        segment=TEXT,
        first_order_date=DATE,
        customer_since_days=INTEGER,
    ),
)

FACT_SALES = TableSpec(
    "fact_sales",
    "Order lines, with revenue after discount and profit",
    _build_schema(
        "order_line_key",
        "order_date",
        "customer_key",
        "product_key",
        "location_key",
        order_line_key=TEXT,
        order_id=TEXT,
        order_date=DATE,
        ship_date=DATE,
        order_timestamp=TIMESTAMP,
        customer_key=TEXT,
        product_key=TEXT,
        location_key=TEXT,
        ship_mode=TEXT,
        quantity=INTEGER,
        sales_amount=MONEY,
        discount_pct=MONEY,
        profit_amount=MONEY,
    ),
    partition_by="order_date",
    cluster_by=("customer_key", "product_key"),
)

ORDER_EXPORT = TableSpec(
    "order_export",
    "Flat export of a shop system: order lines with customer, place and product inline",
    _build_schema(
        "row_id",
        row_id=INTEGER,
        order_no=TEXT,
        ordered_at=TIMESTAMP,
        shipped_at=TIMESTAMP,
        ship_mode=TEXT,
        customer_no=INTEGER,
        customer_name=TEXT,
        segment=TEXT,
        **dict.fromkeys(GEOGRAPHY_COLUMNS, TEXT),
        sku=TEXT,
        product_name=TEXT,
        category=TEXT,
        sub_category=TEXT,
        quantity=INTEGER,
        amount=MONEY,
        discount=MONEY,
        profit=MONEY,
    ),
)

CSV_LINES = TableSpec(
    "csv_lines",
    "Landing table of delivered CSV files, one row per line of text",
    _build_schema(
        "line_id",
        "table_name",
        "file_name",
        "line_no",
        "line_text",
        line_id=INTEGER,
        table_name=TEXT,
        file_name=TEXT,
        line_no=INTEGER,
        line_text=TEXT,
    ),
)

LINE_UPDATES = TableSpec(
    "line_updates",
    "Feed of new, corrected and deleted order lines; a greater update_id is newer",
    _build_schema(
        "update_id",
        "sent_at",
        "is_deleted",
        "order_line_key",
        update_id=INTEGER,
        sent_at=TIMESTAMP,
        is_deleted=BOOLEAN,
        **_column_types(FACT_SALES),
    ),
)

CUSTOMER_UPDATES = TableSpec(
    "customer_updates",
    "Feed of new and changed customers; a greater update_id is newer",
    _build_schema(
        "update_id",
        "sent_at",
        "customer_key",
        update_id=INTEGER,
        sent_at=TIMESTAMP,
        **_column_types(DIM_CUSTOMERS),
    ),
)

CUSTOMER_SIGNUPS = TableSpec(
    "customer_signups",
    "Newly opened accounts that are not yet in the customer dimension",
    _build_schema(
        "signup_id",
        "signed_up_at",
        "customer_key",
        signup_id=INTEGER,
        signed_up_at=TIMESTAMP,
        customer_key=TEXT,
        customer_id=TEXT,
        customer_name=TEXT,
        segment=TEXT,
        location_key=TEXT,
    ),
)

MARKETING_SPEND = TableSpec(
    "marketing_spend",
    "Booked costs of acquiring customers; credit notes are negative",
    _build_schema(
        "spend_id",
        spend_id=INTEGER,
        spend_date=DATE,
        channel=TEXT,
        campaign=TEXT,
        amount=MONEY,
    ),
)

# In load order, so dimension errors surface before they cause orphaned fact rows.
STAR_TABLES = (DIM_DATE, DIM_LOCATIONS, DIM_PRODUCTS, DIM_CUSTOMERS, FACT_SALES)


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from a fact table foreign key to a dimension's primary key."""

    role: str
    fact_column: str
    dimension: TableSpec


RELATIONSHIPS = (
    Relationship("customer", "customer_key", DIM_CUSTOMERS),
    Relationship("product", "product_key", DIM_PRODUCTS),
    Relationship("location", "location_key", DIM_LOCATIONS),
    Relationship("date", "order_date", DIM_DATE),
)


@dataclass(frozen=True)
class Star:
    """The five tables of the sales star schema. Key uniqueness is not enforced."""

    dim_date: DataFrame
    dim_locations: DataFrame
    dim_products: DataFrame
    dim_customers: DataFrame
    fact_sales: DataFrame

    def __getitem__(self, table: TableSpec) -> DataFrame:
        return getattr(self, table.name)

    def parent(self, relationship: Relationship) -> DataFrame:
        """Return the related dimension with its key renamed to match the fact's foreign key."""
        return self[relationship.dimension].withColumnRenamed(
            relationship.dimension.key, relationship.fact_column
        )
