"""Column lists and schemas for every layer of the service-request tables.

One declared schema per layer; nothing is inferred.  The landed layer holds
every ticket field as text, the typed (lake) layer applies lenient parsing,
and the staging layer renames and reorders the 44 ticket columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 44 ticket columns in the order the monthly extract carries them.
RAW_TICKET_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "descriptor_2",
    "location_type",
    "incident_zip",
    "incident_address",
    "street_name",
    "cross_street_1",
    "cross_street_2",
    "intersection_street_1",
    "intersection_street_2",
    "address_type",
    "city",
    "landmark",
    "facility_type",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "police_precinct",
    "bbl",
    "borough",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "open_data_channel_type",
    "park_facility_name",
    "park_borough",
    "vehicle_type",
    "taxi_company_borough",
    "taxi_pick_up_location",
    "bridge_highway_name",
    "bridge_highway_direction",
    "road_ramp",
    "bridge_highway_segment",
    "latitude",
    "longitude",
    "location",
]

# Columns that describe where a landed record came from.
LOAD_COLUMNS = ["file_id", "load_month", "pulled_at"]

DATE_COLUMNS = ["created_date", "closed_date", "due_date", "resolution_action_updated_date"]
INTEGER_COLUMNS = ["council_district", "x_coordinate_state_plane", "y_coordinate_state_plane"]
FLOAT_COLUMNS = ["latitude", "longitude"]
DECIMAL_COLUMNS = ["x_coordinate_state_plane", "y_coordinate_state_plane", "latitude", "longitude"]

# Decimal type the staging layer gives the four coordinates.
COORDINATE_DECIMAL = T.DecimalType(38, 9)

LOCATION_TYPE = T.StructType(
    [T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType())]
)


def _raw_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.TimestampNTZType()
    if name in INTEGER_COLUMNS:
        return T.LongType()
    if name in FLOAT_COLUMNS:
        return T.DoubleType()
    return T.StringType()


# Landed layer: load columns plus every ticket field as text.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("load_month", T.StringType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_TICKET_COLUMNS]
)

# Typed (lake) layer: the raw schema after lenient parsing.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("load_month", T.StringType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, _raw_type(c)) for c in RAW_TICKET_COLUMNS]
)

EXTRACT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("load_month", T.StringType()),
        T.StructField("pulled_at", T.TimestampNTZType()),
        T.StructField("overwrite", T.BooleanType()),
        T.StructField("row_limit", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("file_name", T.StringType()),
    ]
)

# Raw names the staging layer renames.
STAGING_RENAMES = {
    "unique_key": "ticket_id",
    "complaint_type": "problem",
    "descriptor": "problem_detail",
    "descriptor_2": "additional_details",
}

# Staging columns in their published order, with their types.
STAGING_COLUMNS = [
    ("ticket_id", T.StringType()),
    ("created_date", T.TimestampNTZType()),
    ("closed_date", T.TimestampNTZType()),
    ("due_date", T.TimestampNTZType()),
    ("resolution_action_updated_date", T.TimestampNTZType()),
    ("agency", T.StringType()),
    ("agency_name", T.StringType()),
    ("problem", T.StringType()),
    ("problem_detail", T.StringType()),
    ("additional_details", T.StringType()),
    ("location_type", T.StringType()),
    ("incident_zip", T.StringType()),
    ("incident_address", T.StringType()),
    ("street_name", T.StringType()),
    ("cross_street_1", T.StringType()),
    ("cross_street_2", T.StringType()),
    ("intersection_street_1", T.StringType()),
    ("intersection_street_2", T.StringType()),
    ("address_type", T.StringType()),
    ("city", T.StringType()),
    ("landmark", T.StringType()),
    ("facility_type", T.StringType()),
    ("status", T.StringType()),
    ("resolution_description", T.StringType()),
    ("community_board", T.StringType()),
    ("council_district", T.LongType()),
    ("police_precinct", T.StringType()),
    ("bbl", T.StringType()),
    ("borough", T.StringType()),
    ("x_coordinate_state_plane", COORDINATE_DECIMAL),
    ("y_coordinate_state_plane", COORDINATE_DECIMAL),
    ("latitude", COORDINATE_DECIMAL),
    ("longitude", COORDINATE_DECIMAL),
    ("location", LOCATION_TYPE),
    ("open_data_channel_type", T.StringType()),
    ("park_facility_name", T.StringType()),
    ("park_borough", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("taxi_company_borough", T.StringType()),
    ("taxi_pick_up_location", T.StringType()),
    ("bridge_highway_name", T.StringType()),
    ("bridge_highway_direction", T.StringType()),
    ("road_ramp", T.StringType()),
    ("bridge_highway_segment", T.StringType()),
]
STAGING_NAMES = [n for n, _ in STAGING_COLUMNS]
STAGING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in STAGING_COLUMNS])

# Enriched incident columns: staging plus the two lookup attributes and the duplicate count.
ENRICHED_NAMES = STAGING_NAMES + ["is_public_view", "building_management_program"]
INCIDENT_NAMES = ENRICHED_NAMES + ["multiple_tickets_count"]

# Columns that identify one incident: tickets sharing all of them report the same event.
INCIDENT_KEY = [
    "problem",
    "created_date",
    "agency",
    "incident_address",
    "x_coordinate_state_plane",
    "y_coordinate_state_plane",
    "problem_detail",
    "additional_details",
]

# Agency spelling the housing lookup join requires on the ticket.
HOUSING_AGENCY_NAME = "Department of Housing Preservation and Development"

# Text tokens the extract uses for a missing value.
NULL_TOKENS = ["NA", "N/A", ""]

MONTHLY_REPORT_NAMES = [
    "report_month",
    "borough",
    "agency",
    "problem",
    "is_public_view",
    "total_requests",
    "closed_requests",
    "closure_rate_pct",
    "avg_resolution_hours",
]
ANNUAL_REPORT_NAMES = [
    "report_year",
    "borough",
    "agency",
    "problem",
    "total_requests",
    "closed_requests",
    "avg_resolution_hours",
]

INCIDENT_SCHEMA = T.StructType(
    [
        *STAGING_SCHEMA.fields,
        T.StructField("is_public_view", T.StringType()),
        T.StructField("building_management_program", T.StringType()),
        T.StructField("multiple_tickets_count", T.LongType()),
    ]
)
MONTHLY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_month", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("is_public_view", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("closed_requests", T.LongType()),
        T.StructField("closure_rate_pct", T.DoubleType()),
        T.StructField("avg_resolution_hours", T.DoubleType()),
    ]
)
ANNUAL_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report_year", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("agency", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("closed_requests", T.LongType()),
        T.StructField("avg_resolution_hours", T.DoubleType()),
    ]
)
