"""Daily marts: impressions and event counts per date and dimension.

All marts are computed in a single pass and represented as one *stacked* DataFrame with the columns
`mart`, `reg_date`, `dim_value` (the dimension value as a string) and the counts.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from sparkmarts.functions.aggregates import sum_columns
from sparkmarts.operators.frames import (
    aggregate_by_each_dimension,
    union_with_labels,
    union_all,
)
from sparkmarts.schemas import (
    BIGINT,
    CLEAN_IMPRESSIONS,
    COUNT_COLUMNS,
    DATE,
    EVENT_TAGS,
    IMPRESSIONS,
    TAG_COUNTS,
    schema_of,
)

# Maps each mart name to the cleaned impression column it groups by.
MartDefinitions = Mapping[str, str]

STANDARD_DIMENSIONS = ("mm_dma", "site_id", "hardware")
STACKED_KEY = ("mart", "reg_date", "dim_value")
STACKED_COLUMNS = (*STACKED_KEY, *COUNT_COLUMNS)
MEASURES = (*COUNT_COLUMNS, "event_count", "survivor_count")

_SURVIVOR_COUNT_EXPRS = (
    "bigint(uid IS NOT NULL) AS impression_count",
    "1L AS survivor_count",
)
_EVENT_COUNT_EXPRS = (
    "1L AS event_count",
    *(f"bigint(tag = '{tag}') AS {tag}" for tag in EVENT_TAGS),
)


def define_marts(*dimensions: str) -> dict[str, str]:
    """Define one mart per dimension, named `mart_by_<dimension>`."""
    return {f"mart_by_{dimension}": dimension for dimension in dimensions}


STANDARD_MARTS = define_marts(*STANDARD_DIMENSIONS)


def validate_definitions(definitions: MartDefinitions) -> None:
    """Reject empty definitions, invalid table names, and unknown or duplicate dimensions."""
    if not definitions:
        raise ValueError("At least one mart must be defined")
    for name, dimension in definitions.items():
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(f"{name!r} can't be the name of a mart")
        if dimension not in IMPRESSIONS.names or dimension == "uid":
            raise ValueError(f"{name} groups by {dimension!r}, which is no dimension")
    if len(set(definitions.values())) < len(definitions):
        raise ValueError("Two marts group by the same dimension")


def mart_schema(dimension: str) -> StructType:
    """Return the schema of a single mart, using the dimension's original name and type."""
    key_fields = {"reg_date": DATE, dimension: CLEAN_IMPRESSIONS[dimension].dataType}
    return schema_of(schema_of(**key_fields, impression_count=BIGINT), TAG_COUNTS)


def aggregate_marts(
    df: DataFrame, definitions: MartDefinitions, aggregates: Sequence[Column]
) -> DataFrame:
    """Compute `aggregates` for the groups of all marts as one stacked DataFrame."""
    validate_definitions(definitions)
    mart_names = {dimension: name for name, dimension in definitions.items()}
    groups = aggregate_by_each_dimension(df, list(mart_names), ["reg_date"], aggregates)
    return groups.withColumnRenamed("dimension", "mart").replace(
        mart_names, subset="mart"
    )


def aggregate_facts(
    facts: DataFrame, definitions: MartDefinitions = STANDARD_MARTS
) -> DataFrame:
    """Aggregate `with_event_counts` output into stacked marts, keeping groups with null keys.

    Besides the mart counts, each group has `event_count` (events of any tag) and `survivor_count`
    (its row count, including the null-uid row that `impression_count` excludes).
    """
    with_counts = facts.selectExpr("*", *_SURVIVOR_COUNT_EXPRS)
    return aggregate_marts(with_counts, definitions, sum_columns(MEASURES))


def aggregate_silver(
    impressions: DataFrame,
    events: DataFrame,
    definitions: MartDefinitions = STANDARD_MARTS,
) -> DataFrame:
    """Aggregate deduplicated impressions and events like `aggregate_facts`, but without a join.

    Events must already have their impression's date and dimensions.
    """
    with_counts = [
        impressions.selectExpr("*", *_SURVIVOR_COUNT_EXPRS),
        events.selectExpr("*", *_EVENT_COUNT_EXPRS),
    ]
    return aggregate_marts(
        union_all(with_counts), definitions, sum_columns(MEASURES)
    ).fillna(0, MEASURES)


def build_complete_marts(
    facts: DataFrame, definitions: MartDefinitions = STANDARD_MARTS
) -> DataFrame:
    """Build stacked marts in which groups with a null date or dimension keep their events."""
    return aggregate_facts(facts, definitions).selectExpr(*STACKED_COLUMNS)


def build_classic_marts(
    facts: DataFrame, definitions: MartDefinitions = STANDARD_MARTS
) -> DataFrame:
    """Build stacked marts as published by the daily job; see `apply_classic_rules`."""
    return apply_classic_rules(aggregate_facts(facts, definitions), definitions)


def apply_classic_rules(
    groups: DataFrame, definitions: MartDefinitions = STANDARD_MARTS
) -> DataFrame:
    """Handle null keys in `aggregate_facts` output as consumers of the daily job expect.

    A group with a null date or dimension value reports its impressions but no events.
    For a numeric dimension, the events of a date's null group are reported in a separate row under
    code 0, if that code occurs on the date. Code 0 can therefore appear twice.
    """
    zero_counts = ", ".join(f"0L AS {tag}" for tag in EVENT_TAGS)
    event_counts = f"struct({', '.join(EVENT_TAGS)})"
    numeric_marts = [
        name
        for name, dimension in definitions.items()
        if isinstance(CLEAN_IMPRESSIONS[dimension].dataType, NumericType)
    ]
    if numeric_marts:
        # Each window partition holds a single group, or both the code 0 and null groups.
        code = F.coalesce("dim_value", F.when(F.col("mart").isin(numeric_marts), "0"))
        attributed_counts = F.expr(
            f"collect_list(if(event_count > 0, {event_counts}, NULL))"
        ).over(Window.partitionBy(code, "reg_date", "mart"))
    else:
        attributed_counts = F.expr(f"array({event_counts})")
    include_events = (
        "reg_date IS NOT NULL AND dim_value IS NOT NULL AND size(credited) > 0"
    )
    return groups.withColumn("credited", attributed_counts).selectExpr(
        *STACKED_KEY,
        "impression_count",
        f"inline(if({include_events}, credited, array(struct({zero_counts}))))",
    )


def select_mart(stacked: DataFrame, name: str, dimension: str) -> DataFrame:
    """Select one mart from a stacked DataFrame, conforming to `mart_schema`."""
    data_type = CLEAN_IMPRESSIONS[dimension].dataType.simpleString()
    mart_df = stacked.filter(F.col("mart") == name)
    return mart_df.selectExpr(
        "reg_date", f"CAST(dim_value AS {data_type}) AS {dimension}", *COUNT_COLUMNS
    )


def stack_marts(
    marts: Mapping[str, DataFrame], definitions: MartDefinitions
) -> DataFrame:
    """Stack individual marts, reversing `select_mart`. Extra columns keep their position."""
    normalised = {
        name: df.withColumnRenamed(definitions[name], "dim_value").withColumn(
            "dim_value", F.expr("string(dim_value)")
        )
        for name, df in marts.items()
    }
    return union_with_labels(normalised, "mart")
