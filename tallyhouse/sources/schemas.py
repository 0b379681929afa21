"""Schemas and logical keys of the raw tables. The source enforces neither key nor NOT NULL constraints."""

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A raw table definition: name, schema in file column order, and unenforced primary key."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


ORDERS = Table(
    "raw_orders",
    schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    key=("order_id",),
)
ITEMS = Table(
    "raw_order_items",
    schema_of(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=DOUBLE,
        freight_value=DOUBLE,
    ),
    key=("order_id", "order_item_id"),
)
CUSTOMERS = Table(
    "raw_customers",
    schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    key=("customer_id",),
)
# The "lenght" misspelling matches the source exports.
PRODUCTS = Table(
    "raw_products",
    schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    key=("product_id",),
)
SELLERS = Table(
    "raw_sellers",
    schema_of(
        seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
    ),
    key=("seller_id",),
)
PAYMENTS = Table(
    "raw_payments",
    schema_of(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=DOUBLE,
    ),
    key=("order_id", "payment_sequential"),
)
REVIEWS = Table(
    "raw_reviews",
    schema_of(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    key=("review_id", "order_id"),
)
TRANSLATION = Table(
    "category_translation",
    schema_of(product_category_name=TEXT, product_category_name_english=TEXT),
    key=("product_category_name",),
)
GEOLOCATION = Table(
    "raw_geolocation",
    schema_of(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DOUBLE,
        geolocation_lng=DOUBLE,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
)
ORDER_UPDATES = Table(
    "raw_order_updates",
    StructType(
        schema_of(update_id=LONG, changed_at=TIME, exported_at=TIME).fields
        + ORDERS.schema.fields
    ),
    key=("update_id",),
)
UPLOADS = Table(
    "raw_uploads",
    schema_of(
        upload_id=LONG,
        file_name=TEXT,
        source_table=TEXT,
        uploaded_at=TIME,
        content=TEXT,
    ),
    key=("upload_id",),
)

# The eight tables that the warehouse is built from, and the nine that arrive as CSV files.
WAREHOUSE_SOURCES = (
    ORDERS,
    ITEMS,
    CUSTOMERS,
    PRODUCTS,
    SELLERS,
    PAYMENTS,
    REVIEWS,
    TRANSLATION,
)
CSV_SOURCES = (*WAREHOUSE_SOURCES, GEOLOCATION)

# Order lifecycle columns. All are timestamps, although three names end in "date".
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
