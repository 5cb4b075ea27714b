"""Display labels for the codes used in timetables and live documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.basics import ColumnOrName, column, decode

# GTFS route_type codes.
ROUTE_TYPES = {
    0: "Tram/Streetcar",
    1: "Subway/Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    5: "Cable Tram",
    6: "Aerial Lift",
    7: "Funicular",
    11: "Trolleybus",
    12: "Monorail",
}
# GTFS location_type codes.
LOCATION_TYPES = {
    0: "Stop/Platform",
    1: "Station",
    2: "Entrance/Exit",
    3: "Generic Node",
    4: "Boarding Area",
}
# GTFS wheelchair_boarding codes.
WHEELCHAIR_BOARDING = {0: "No Information", 1: "Accessible", 2: "Not Accessible"}
# Maps mode names in live documents to route_type codes.
MODE_ROUTE_TYPES = {
    "TRAM": 0,
    "STREETCAR": 0,
    "SUBWAY": 1,
    "METRO": 1,
    "RAIL": 2,
    "BUS": 3,
    "FERRY": 4,
}
UNKNOWN_ROUTE_TYPE = 99


def route_type_name(code: ColumnOrName) -> Column:
    return decode(code, ROUTE_TYPES, "Other")


def route_type_or_number(code: ColumnOrName) -> Column:
    """Return the route type label. Unlike `route_type_name`, extended codes get distinct labels, e.g. "Type 700"."""
    return decode(
        code, ROUTE_TYPES, F.coalesce(F.concat(F.lit("Type "), code), F.lit("Unknown"))
    )


def location_type_name(code: ColumnOrName) -> Column:
    return decode(code, LOCATION_TYPES, "Unknown")


def wheelchair_status(code: ColumnOrName) -> Column:
    return decode(code, WHEELCHAIR_BOARDING, "Unknown")


def mode_route_type(mode: ColumnOrName) -> Column:
    return decode(F.upper(column(mode)), MODE_ROUTE_TYPES, UNKNOWN_ROUTE_TYPE)
