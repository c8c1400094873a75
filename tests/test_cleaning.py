from datetime import date, datetime

import pytest

from sparkmarts.functions.time import is_report_time_on
from sparkmarts.operators.cleaning import clean_events
from sparkmarts.quality.fields import score_completeness
from tests.support import to_multiset, create_clean_impressions, events, report

CASES = {
    "hardware": {
        None: "unknown",
        "": "unknown",
        "  ": "unknown",
        " Mobile+Phone ": "mobile_phone",
        "PHONE": "mobile_phone",
        "mobile++phone": "mobile  phone",
        "+": " ",
        "Media Player": "connected_device",
        "Digital+Home+Assistant": "iot_device",
        "Refrigerator": "iot_device",
        "Data Collection Terminal": "other_device",
        "Smart-TV": "smart-tv",
        "\tTablet": "\ttablet",
    },
    "osname": {
        None: "unknown",
        " iOS ": "ios",
        "NULL": "null",
        "ÜNIX": "ünix",
        "a+b": "a+b",
    },
    "site_id": {
        None: None,
        " ": "",
        " WWW.A.example ": "a.example",
        "www.www.b.example": "www.b.example",
        "wwwc.example": "wwwc.example",
    },
}


@pytest.mark.parametrize("column", CASES)
def test_normalizes_text_columns(spark, column):
    reports_df = create_clean_impressions(
        spark, *[report(raw, **{column: raw}) for raw in CASES[column]]
    )
    assert to_multiset(reports_df, "uid", column) == to_multiset(CASES[column].items())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_parses_timestamps_as_utc_in_any_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    # Covers a New York DST gap, a leap day and a pre-epoch timestamp.
    times = ["2021-03-14 02:30:00", "2020-02-29 23:59:59", "1969-12-31 23:59:59"]
    reports_df = create_clean_impressions(
        spark, *[report("a", reg_time=time) for time in times]
    )
    expected = [
        (datetime.fromisoformat(time), date.fromisoformat(time[:10])) for time in times
    ]
    assert to_multiset(reports_df, "reg_time_ts", "reg_date") == to_multiset(expected)


def test_malformed_timestamps_parse_to_null(spark):
    malformed_times = [
        None,
        "",
        "2021-07-21",
        "2021-7-21 10:00:00",
        "2021-07-21T10:00:00",
        " 2021-07-21 10:00:00",
        "2021-07-21 10:00:00\n",
        "2021-07-21 10:00:00.5",
        "2021-02-29 10:00:00",
        "2021-07-21 24:00:00",
        "2021-07-21 23:59:60",
        "0000-01-01 00:00:00",
    ]
    reports_df = create_clean_impressions(
        spark, *[report("a", reg_time=time) for time in malformed_times]
    )
    assert to_multiset(reports_df, "reg_time_ts", "reg_date") == {
        (None, None): len(malformed_times)
    }
    assert reports_df.filter(is_report_time_on("reg_time", ["2021-07-21"])).isEmpty()


def test_clean_events_only_trims_spaces_and_lowercases_tags(spark):
    cleaned_df = clean_events(
        events(spark, (" A ", " FClick "), ("\tb", "x\u00a0"), (None, "  "))
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [("A", "fclick"), ("\tb", "x\u00a0"), (None, "")]
    )
    assert to_multiset(clean_events(cleaned_df)) == to_multiset(cleaned_df)


def test_completeness_treats_null_placeholders_as_missing_and_zero_as_populated(spark):
    reports_df = create_clean_impressions(
        spark,
        report("zeros", mm_dma=0, fc_imp_chk=-1),
        report(
            "words", site_id="www. None", hardware="+", osname="NaN", model="Unknown"
        ),
        report("nulls", mm_dma=None, reg_time="bad"),
    )
    assert to_multiset(
        score_completeness(reports_df), "uid", "quality_score", "unfilled_columns"
    ) == to_multiset(
        [
            ("zeros", 9, ""),
            ("words", 5, "site_id,hardware,osname,model"),
            ("nulls", 7, "mm_dma,reg_time_ts"),
        ]
    )
