"""Impact of late-arriving data on published tables and on streaming event matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns, tag_counts
from sparkmarts.functions.time import HOUR_MICROS, micros_between, utc_date
from sparkmarts.operators.dedup import (
    WITHIN_DATE_KEYS,
    get_best_before_and_after,
    deduplicate_reports,
    outranks,
)
from sparkmarts.operators.events import with_event_counts
from sparkmarts.operators.frames import union_with_labels
from sparkmarts.operators.marts import STANDARD_MARTS, MartDefinitions, aggregate_marts
from sparkmarts.operators.placeholders import flag_placeholders
from sparkmarts.operators.skew import salted_join
from sparkmarts.schemas import COUNT_COLUMNS, EVENT_TAGS


def mart_restatements(
    reports: DataFrame,
    events: DataFrame,
    late_reports: DataFrame,
    late_events: DataFrame,
    definitions: MartDefinitions = STANDARD_MARTS,
) -> DataFrame:
    """Return the `build_complete_marts` rows changed by late data, as deltas (after minus before).

    `change_type` is 'added', 'removed' or 'changed'. To avoid building the marts twice, each
    affected uid is retracted from its old groups (sign -1) and added to its new ones (sign 1).
    Unaffected uids (sign 0) only mark their groups as existing both before and after.
    """
    best_reports = get_best_before_and_after(
        reports, late_reports, list(definitions.values())
    )
    event_counts = _count_events_before_and_after(events, late_events)
    signed_facts = _build_signed_facts(best_reports.join(event_counts, "uid", "left"))
    has_delta = " OR ".join(f"sum({name}) <> 0" for name in COUNT_COLUMNS)
    change_type = f"""CASE WHEN min(sign) = 1 THEN 'added' WHEN max(sign) = -1 THEN 'removed'
                           WHEN {has_delta} THEN 'changed' END AS change_type"""
    changes = aggregate_marts(
        signed_facts, definitions, [F.expr(change_type), *sum_columns(COUNT_COLUMNS)]
    )
    return changes.filter("change_type IS NOT NULL")


def stale_dates(
    published_dates: Sequence[str],
    deduplicated: DataFrame,
    late_reports: DataFrame,
    late_events: DataFrame,
) -> DataFrame:
    """Return the published dates, including empty ones, that late data has made stale.

    `deduplicated` has one row per date and uid, as written by daily runs. Each result row counts
    the date's `stored_impressions`, the `new_impressions` among the late reports, the stored rows
    that a better report would replace (`improved_impressions`), and the `late_events` that match
    stored or new impressions.
    """
    in_scope = F.isnotnull("uid") & F.col("reg_date").cast("string").isin(
        *published_dates
    )
    late = deduplicate_reports(late_reports.filter(in_scope), keys=WITHIN_DATE_KEYS)
    stored = deduplicated.filter(in_scope).select(
        *WITHIN_DATE_KEYS, F.struct("*").alias("stored")
    )
    joined = stored.join(
        late.select(*WITHIN_DATE_KEYS, F.struct("*").alias("late")),
        list(WITHIN_DATE_KEYS),
        "full",
    )
    flagged = joined.select(
        *WITHIN_DATE_KEYS,
        F.isnotnull("stored").alias("is_stored"),
        outranks("late", "stored").alias("late_wins"),
    )
    per_date = (
        with_event_counts(flagged, late_events)
        .groupBy("reg_date")
        .agg(
            F.expr("count_if(is_stored) AS stored_impressions"),
            F.expr("count_if(NOT is_stored) AS new_impressions"),
            F.expr("count_if(is_stored AND late_wins) AS improved_impressions"),
            F.expr("sum(event_count) AS late_events"),
        )
    )
    return per_date.filter("new_impressions + improved_impressions + late_events > 0")


def compute_event_delays(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Count cleaned feed events by tag and `delay_hours` since their uid's first report was loaded.

    Delays are rounded up to whole hours and can be negative if the event arrived first. Events
    with unknown or placeholder uids are counted under a null delay.
    """
    identified_reports = flag_placeholders(reports).filter("NOT is_placeholder")
    first_seen = identified_reports.groupBy("uid").agg(
        F.min("ingestion_ts").alias("first_seen_ts")
    )
    delay_hours = F.ceil(micros_between("first_seen_ts", "ingestion_ts") / HOUR_MICROS)
    joined = salted_join(events, first_seen, ["uid"], "left")
    return joined.groupBy("tag", delay_hours.alias("delay_hours")).agg(
        row_count("event_count")
    )


def _count_events_before_and_after(
    events: DataFrame, late_events: DataFrame
) -> DataFrame:
    all_events = union_with_labels({"early": events, "late": late_events}, "came")
    counts_before = [
        F.expr(f"count_if(tag = '{tag}' AND came = 'early') AS {tag}")
        for tag in EVENT_TAGS
    ]
    return all_events.groupBy("uid").agg(
        F.struct(*counts_before).alias("counts_before"),
        F.struct(*tag_counts()).alias("counts_after"),
    )


def _build_signed_facts(uid_states: DataFrame) -> DataFrame:
    is_unchanged = "before <=> after AND counts_before <=> counts_after"
    stack_sql = """stack(2, if(untouched, NULL, -1), before, counts_before,
                        if(untouched, 0, 1), after, counts_after) AS (sign, report, counts)"""
    return (
        uid_states.withColumn("untouched", F.expr(is_unchanged))
        .selectExpr("uid", stack_sql)
        .filter("sign IS NOT NULL AND report IS NOT NULL")
        .selectExpr(
            "report.*",
            "sign",
            "sign * bigint(uid IS NOT NULL) AS impression_count",
            *[f"sign * nvl(counts.{tag}, 0) AS {tag}" for tag in EVENT_TAGS],
        )
        .withColumn("reg_date", utc_date("reg_time_ts"))
    )
