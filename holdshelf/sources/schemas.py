"""Source table schemas, type codes and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of record_metadata.record_type_code on which a hold can be placed.
TITLE = "b"
VOLUME = "j"
COPY = "i"
HOLDABLE_TYPES = (TITLE, VOLUME, COPY)

# Values of varfield.varfield_type_code.
VOLUME_LABEL_TAG = "v"
TITLE_TEXT_TAG = "t"
TYPED_KEY_TAG = "k"
REPLACED_BY_TAG = "w"

_ID = LongType()
_NUMBER = IntegerType()
_FLAG = BooleanType()
_TEXT = StringType()
_UTC_TIME = TimestampNTZType()


class SourceError(Exception):
    """Raised when a source table is missing or does not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "hold_request": _build_schema(
        id=_ID,
        record_id=_ID,
        patron_record_id=_ID,
        is_ir=_FLAG,
        is_ill=_FLAG,
        is_frozen=_FLAG,
        placed_gmt=_UTC_TIME,
        delay_days=_NUMBER,
        pickup_location_code=_TEXT,
        expires_gmt=_UTC_TIME,
        note=_TEXT,
    ),
    "record_metadata": _build_schema(
        id=_ID,
        record_type_code=_TEXT,
        record_num=_NUMBER,
        record_last_updated_gmt=_UTC_TIME,
        creation_date_gmt=_UTC_TIME,
        deletion_date_gmt=_UTC_TIME,
    ),
    "patron_record": _build_schema(
        record_id=_ID,
        ptype_code=_NUMBER,
        home_library_code=_TEXT,
        expiration_date_gmt=_UTC_TIME,
        block_until_date_gmt=_UTC_TIME,
        owed_amt=DecimalType(18, 2),
        activity_gmt=_UTC_TIME,
    ),
    "bib_record": _build_schema(
        record_id=_ID, bcode2=_TEXT, cataloging_date_gmt=_UTC_TIME
    ),
    "item_record": _build_schema(
        record_id=_ID, is_suppressed=_FLAG, item_status_code=_TEXT, location_code=_TEXT
    ),
    "order_record_cmf": _build_schema(
        order_record_id=_ID, copies=_NUMBER, location_code=_TEXT
    ),
    "order_record_received": _build_schema(
        id=_ID, order_record_id=_ID, received_date_gmt=_UTC_TIME
    ),
    "varfield": _build_schema(
        record_id=_ID, varfield_type_code=_TEXT, field_content=_TEXT
    ),
    "bib_record_item_record_link": _build_schema(bib_record_id=_ID, item_record_id=_ID),
    "bib_record_volume_record_link": _build_schema(
        bib_record_id=_ID, volume_record_id=_ID
    ),
    "volume_record_item_record_link": _build_schema(
        volume_record_id=_ID, item_record_id=_ID
    ),
    "bib_record_order_record_link": _build_schema(
        bib_record_id=_ID, order_record_id=_ID
    ),
}

# Tables that only some jobs read: current loans, a later snapshot of the holds, the log of holds
# closed between the two snapshots, and the patron accounts that staff reviewed afterwards.
ADDITIONAL_SCHEMAS = {
    "checkout": _build_schema(
        item_record_id=_ID,
        patron_record_id=_ID,
        checkout_gmt=_UTC_TIME,
        due_date_gmt=_UTC_TIME,
        loan_days=_NUMBER,
    ),
    "hold_request_later": SCHEMAS["hold_request"],
    "hold_closure": _build_schema(
        id=_ID, hold_id=_ID, outcome_code=_TEXT, closed_date_gmt=_UTC_TIME
    ),
    "patron_review": _build_schema(
        patron_record_id=_ID, review_date_gmt=_UTC_TIME, verdict_code=_TEXT
    ),
}

ALL_SCHEMAS = SCHEMAS | ADDITIONAL_SCHEMAS


def validate_schema(
    name: str, df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Return ``df``, or raise listing all missing or mistyped columns. Allows extra columns."""
    actual_types = {column.name: column.dataType for column in df.schema}
    errors = [
        (
            f"column {column.name} is missing"
            if column.name not in actual_types
            else f"column {column.name} is {actual_types[column.name].simpleString()}"
            f" instead of {column.dataType.simpleString()}"
        )
        for column in schema or ALL_SCHEMAS[name]
        if actual_types.get(column.name) != column.dataType
    ]
    if errors:
        raise SourceError(f"Table {name}: {'; '.join(errors)}")
    return df
