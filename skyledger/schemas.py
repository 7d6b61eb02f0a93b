"""Column names and explicit schemas. The library never uses schema inference."""

ID = "id"
NAME = "name"
HAZARDOUS = "is_potentially_hazardous_asteroid"
DIAMETER_MIN = "estimated_diameter_min_km"
DIAMETER_MAX = "estimated_diameter_max_km"
VELOCITY = "relative_velocity_km_sec"
DISTANCE = "miss_distance_km"
DATE = "searching_date"

# An approach record describes one object passing Earth, as listed under one feed date.
APPROACH_TYPES = {
    ID: "bigint",
    NAME: "string",
    HAZARDOUS: "boolean",
    DIAMETER_MIN: "double",
    DIAMETER_MAX: "double",
    VELOCITY: "double",
    DISTANCE: "double",
    DATE: "date",
}
APPROACH_COLUMNS = tuple(APPROACH_TYPES)
APPROACH_SCHEMA = ", ".join(
    f"{column} {dtype}" for column, dtype in APPROACH_TYPES.items()
)
KEY_COLUMNS = (ID, DATE)
VALUE_COLUMNS = tuple(
    column for column in APPROACH_COLUMNS if column not in KEY_COLUMNS
)
MEASURE_COLUMNS = (DIAMETER_MIN, DIAMETER_MAX, VELOCITY, DISTANCE)
MAX_NAME_LENGTH = 256

# Sort key for arrival order: send time, source id (response, file or batch), then row number within
# that source. "First" and "last" always refer to this column, never to file order.
POSITION = "position"
POSITION_TYPE = "struct<sent_at: timestamp_ntz, source_id: bigint, row_no: bigint>"

# Inclusive date bounds of a feed request.
WINDOW_COLUMNS = ("start_date", "end_date")

INPUT_SCHEMAS = {
    "feed_responses": (
        "response_id bigint, fetched_at timestamp_ntz, start_date date, end_date date, "
        "http_status int, body string"
    ),
    "approach_loads": f"batch_id bigint, row_no int, loaded_at timestamp_ntz, {APPROACH_SCHEMA}",
    "asteroids": APPROACH_SCHEMA,
    "snapshot_files": "file_id bigint, written_at timestamp_ntz, content string",
    "export_files": "file_id bigint, written_at timestamp_ntz, content string",
    "range_requests": (
        "request_id bigint, start_date date, end_date date, from_km double, to_km double"
    ),
    "resorts": "resort_name string, state string",
    "price_paid": (
        "sale_id bigint, sale_date date, price bigint, type string, is_new boolean, "
        "street string, town string"
    ),
    "area_codes": "name string, code string",
}
