"""Row-level cleaning of raw reports. No rows are dropped, and extra columns pass through."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.text import (
    folded,
    default_if_empty,
    replace_synonyms,
    strip_prefix,
)
from sparkmarts.functions.time import parse_report_time, utc_date

UNKNOWN = "unknown"

# Device types reported in the marts.
HARDWARE_CLASSES = (
    "mobile_phone",
    "desktop",
    "tablet",
    "connected_device",
    "iot_device",
    "other_device",
)

# Maps the device names sent by collectors to canonical device types.
HARDWARE_SYNONYMS = {
    "mobile phone": "mobile_phone",
    "mobile": "mobile_phone",
    "phone": "mobile_phone",
    "media player": "connected_device",
    "refrigerator": "iot_device",
    "digital home assistant": "iot_device",
    "data collection terminal": "other_device",
}


def clean_impressions(raw: DataFrame) -> DataFrame:
    """Normalise device and site text, and add `reg_time_ts` and `reg_date`.

    Missing device text becomes 'unknown', a missing site stays missing, and an unparseable
    timestamp yields nulls. The uid is an identifier and is left unchanged.
    """
    device_columns = {
        name: default_if_empty(folded(name), UNKNOWN)
        for name in ("osname", "model", "hardware")
    }
    # Some collectors send the device type URL-encoded.
    device_columns["hardware"] = F.replace(
        device_columns["hardware"], F.lit("+"), F.lit(" ")
    )
    # Use two projections so that expressions reused in the second are evaluated only once.
    normalised = raw.withColumns(
        {
            **device_columns,
            "site_id": folded("site_id"),
            "reg_time_ts": parse_report_time("reg_time"),
        }
    )
    return normalised.withColumns(
        {
            "hardware": replace_synonyms("hardware", HARDWARE_SYNONYMS),
            "site_id": strip_prefix("site_id", "www."),
            "reg_date": utc_date("reg_time_ts"),
        }
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Trim the uid and tag, and lowercase the tag."""
    return raw.withColumns({"uid": F.trim("uid"), "tag": folded("tag")})
