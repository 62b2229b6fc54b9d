"""Explicit schemas for every table the library reads or writes.

All columns are nullable. Tables are read with these schemas instead of
inference, so a packed clock such as ``0605`` never turns into a number by
accident and a changed upstream type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, DT, TS, TSN = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampType(),
    T.TimestampNTZType(),
)


def struct_type(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Hubs as flight status records spell them at ingest (short names) and as the
# raw flight table files them (Gimpo under its long name).
HUBS_SHORT = ("김포", "인천", "제주")
HUBS_RAW = ("인천", "서울/김포", "제주")
# Weather stations of the three hubs: Gimpo, Incheon, Jeju.
HUB_STATIONS = (110, 113, 182)

# The eleven flight status fields kept from each record.
FLIGHT_FIELDS = (
    "AIRLINE_KOREAN", "AIRPORT", "ARRIVED_KOR", "BOARDING_KOR", "FLIGHT_DATE",
    "IO", "LINE", "RMK_KOR", "STD", "ETD", "UFID",
)

# The 27 whitespace-separated fields of one line of a weather text pull.
WEATHER_TEXT_FIELDS = (
    "S", "TM", "L_VIS", "R_VIS", "L_RVR", "R_RVR", "CH_MIN", "TA", "TD", "HM",
    "PS", "PA", "RN", "B1", "B2", "WD02", "WD02_MAX", "WD02_MIN", "WS02",
    "WS02_MAX", "WS02_MIN", "WD10", "WD10_MAX", "WD10_MIN", "WS10", "WS10_MAX",
    "WS10_MIN",
)
# The 13 measures kept in the raw weather table, in table order.
WEATHER_MEASURES = (
    "L_VIS", "L_RVR", "CH_MIN", "TA", "HM", "PA", "RN", "WS02", "WS02_MAX",
    "WS02_MIN", "WS10", "WS10_MAX", "WS10_MIN",
)

FLIGHT_RECORDS = struct_type(
    ("AIRLINE_KOREAN", S), ("AIRPORT", S), ("ARRIVED_KOR", S), ("BOARDING_KOR", S),
    ("FLIGHT_DATE", DT), ("IO", S), ("LINE", S), ("RMK_KOR", S), ("STD", L),
    ("ETD", L), ("UFID", S), ("DELAY_TIME", D), ("target_airport", S),
)

WEATHER_OBS = struct_type(("S", L), ("TM", S), *[(m, D) for m in WEATHER_MEASURES])

STATION_AIRPORTS = struct_type(("S", L), ("AIRPORT_NAME", S), ("AIRPORT_CODE", S))

CITY_CODES = struct_type(("cityCode", S), ("cityEng", S), ("cityKor", S))

AIRPORT_COORDS = struct_type(("iata_code", S), ("latitude_deg", D), ("longitude_deg", D))

FLIGHT_PAGES = struct_type(
    ("request_id", L), ("batch_id", L), ("region", S), ("flight_date", S),
    ("page_no", L), ("per_page", L), ("fetched_at", TS), ("http_status", L),
    ("body", S),
)

XML_PAGES = struct_type(
    ("request_id", L), ("feed", S), ("region", S), ("sch_date", S), ("page_no", L),
    ("fetched_at", TS), ("http_status", L), ("body", S),
)

WEATHER_PULLS = struct_type(
    ("request_id", L), ("S", L), ("run_at", TS), ("fetched_at", TS), ("tm", S),
    ("body", S),
)

PARKING_POLLS = struct_type(
    ("request_id", L), ("airport_code", S), ("region", S), ("polled_at", TS),
    ("http_status", L), ("body", S),
)

TABLES: dict[str, T.StructType] = {
    "flight_records": FLIGHT_RECORDS,
    "weather_obs": WEATHER_OBS,
    "station_airports": STATION_AIRPORTS,
    "city_codes": CITY_CODES,
    "airport_coords": AIRPORT_COORDS,
    "flight_pages": FLIGHT_PAGES,
    "xml_pages": XML_PAGES,
    "weather_pulls": WEATHER_PULLS,
    "parking_polls": PARKING_POLLS,
}

# Route map rows, one per (UFID, target_airport).
FLIGHT_MAP = struct_type(
    ("UFID", S), ("ARRIVED_KOR", S), ("BOARDING_KOR", S), ("origin_lat", D),
    ("origin_lon", D), ("destination_lat", D), ("destination_lon", D),
    ("ETD", TS), ("FLIGHT_DATE", DT), ("target_airport", S),
)

# Seven lot fields of the raw parking tables.
PARKING_LOT = struct_type(
    ("airportKor", S), ("parkingAirportCodeName", S), ("parkingCongestion", S),
    ("parkingCongestionDegree", L), ("parkingOccupiedSpace", L),
    ("parkingTotalSpace", L), ("datetm", L),
)

RAW_WEATHER = WEATHER_OBS

RAW_FLIGHTS = struct_type(
    ("AIRLINE_KOREAN", S), ("AIRPORT", S), ("ARRIVED_KOR", S), ("BOARDING_KOR", S),
    ("FLIGHT_DATE", DT), ("IO", S), ("LINE", S), ("RMK_KOR", S), ("STD", L),
    ("ETD", L), ("UFID", S), ("DELAY_TIME", D), ("target_airport", S),
)
