"""Schema definitions for the input and derived tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The viewer actions counted by the marts, in column order.
EVENT_TAGS = ("fclick", "registration", "vcontent", "vlead", "vregistration", "vsignup")
COUNT_COLUMNS = ("impression_count", *EVENT_TAGS)

IMPRESSIONS = schema_of(
    reg_time=STRING,
    uid=STRING,
    fc_imp_chk=INT,
    fc_time_chk=INT,
    utmtr=INT,
    mm_dma=INT,
    osname=STRING,
    model=STRING,
    hardware=STRING,
    site_id=STRING,
)
EVENTS = schema_of(uid=STRING, tag=STRING)

# Schemas with ingestion metadata, used by the hourly feeds and bronze.
LOADED_IMPRESSIONS = schema_of(IMPRESSIONS, ingestion_ts=TIMESTAMP, source_file=STRING)
LOADED_EVENTS = schema_of(EVENTS, ingestion_ts=TIMESTAMP, source_file=STRING)

# Unparsed text files, one row per line.
LINES = schema_of(source_file=STRING, line_no=BIGINT, line_text=STRING)

CLEAN_IMPRESSIONS = schema_of(IMPRESSIONS, reg_time_ts=TIMESTAMP, reg_date=DATE)
DATED_EVENTS = schema_of(EVENTS, reg_date=DATE)
TAG_COUNTS = schema_of(**dict.fromkeys(EVENT_TAGS, BIGINT))
# `event_count` also includes events with tags outside `EVENT_TAGS`.
EVENT_COUNTS = schema_of(schema_of(event_count=BIGINT), TAG_COUNTS)
