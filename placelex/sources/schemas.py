"""Schemas for all inputs, as DDL strings."""

# Event CSV columns in file order, spelled exactly as in the header.
EVENT_COLUMNS = {
    "event_id": "string",
    "event_name": "string",
    "description": "string",
    "venue_id": "bigint",
    "country": "string",
    "city": "string",
    "address": "string",
    "location": "string",
    "longitude": "double",
    "lattitude": "double",
    "group_id": "bigint",
    "group_name": "string",
    "group_desc": "string",
    "group_lon": "double",
    "group_lat": "double",
    "group_urlname": "string",
}
EVENT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in EVENT_COLUMNS.items())

# The events on one page of the listing API.
RESULTS_SCHEMA = """array<struct<
    id: string, name: string, description: string,
    group: struct<id: bigint, name: string, who: string,
                  group_lon: double, group_lat: double, urlname: string>,
    venue: struct<id: bigint, name: string, localized_country_name: string, city: string,
                  address_1: string, lon: double, lat: double>>>"""

CITY_LIST_SCHEMA = "city string, state string"
CITY_DOCUMENT_SCHEMA = "city string, events array<string>"

_FETCH_SCHEMA = (
    f"crawl_id bigint, {CITY_LIST_SCHEMA}, page_offset bigint, fetched_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "event_listings": f"row_id bigint, {EVENT_SCHEMA}, crawled_at timestamp_ntz",
    "event_csv_files": "file_id bigint, file_name string, landed_at timestamp_ntz, csv_text string",
    "api_pages": (
        f"page_id bigint, {_FETCH_SCHEMA}, problem string, meta struct<count: bigint>, results {RESULTS_SCHEMA}"
    ),
    "api_responses": f"response_id bigint, {_FETCH_SCHEMA}, body string",
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, route string, term string",
    "crawl_cities": CITY_LIST_SCHEMA,
    "stop_words": "word string",
}
