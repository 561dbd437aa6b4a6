"""Explicit schemas, which avoid an extra pass over the input for schema inference."""

# Maps the JSON fields of a log line (all strings) to probe log column names.
LOG_FIELDS = {
    "tanzhen_id": "probe_id",
    "mac": "mac",
    "time": "seen_time",
    "rssi": "rssi",
    "range": "range_m",
}

SIGHTING_SCHEMA = "probe_id string, mac string, t bigint, rssi int, range_m int"
VISIT_SCHEMA = "mac string, in_time bigint, out_time bigint, stay_time bigint"
FLOW_SCHEMA = "time bigint, num bigint"
SHOP_FLOW_SCHEMA = f"{FLOW_SCHEMA}, shop_id bigint"

_READING_SCHEMA = "mac string, seen_time string, rssi string, range_m string"

TABLE_SCHEMAS = {
    "probe_log": f"probe_id string, {_READING_SCHEMA}, received_at timestamp_ntz",
    "log_lines": "line_id bigint, file_name string, line_text string",
    "probe_uploads": (
        "upload_id bigint, probe_id string, received_at timestamp_ntz, "
        f"geo struct<lat double, lon double>, readings array<struct<{_READING_SCHEMA}>>"
    ),
    "visit_records": f"{VISIT_SCHEMA}, shop_id bigint, loaded_at timestamp_ntz",
    "people_flow": "flow_time bigint, num bigint, shop_id bigint",
    "probes": "probe_id string, shop_id bigint, zone_name string, x_m double, y_m double",
    "shops": "shop_id bigint, shop_name string, mall_id bigint, city string, category string",
    "device_labels": "mac string, device_kind string",
    "events": "user_id bigint, ts timestamp_ntz",
}
