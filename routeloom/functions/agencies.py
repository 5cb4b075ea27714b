"""Agency expressions for global ids (`AGENCY:local_id`), paths and filters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.basics import (
    ColumnOrName,
    column,
    decode,
    first_match,
    or_else,
)

ALL_AGENCIES = "All"
# One or more agencies. None and `ALL_AGENCIES` match every agency.
AgencyFilter = str | Sequence[str] | None


def is_all_agencies(agency: AgencyFilter) -> bool:
    return agency is None or ALL_AGENCIES in _as_list(agency)


def matches_agency(agency: AgencyFilter) -> Column:
    """Build a filter predicate on the `agency` column."""
    return (
        F.lit(True)
        if is_all_agencies(agency)
        else F.col("agency").isin(_as_list(agency))
    )


def id_prefix(global_id: ColumnOrName, otherwise: Column | str | None = None) -> Column:
    """Return the text before an id's first colon, or `otherwise` if it has no colon."""
    prefix = F.substring_index(global_id, ":", 1)
    return F.when(column(global_id).contains(":"), prefix).otherwise(otherwise)


def global_id(agency: ColumnOrName, local_id: ColumnOrName) -> Column:
    """Prefix an id with its agency, unless it already has that prefix."""
    prefix = F.concat(agency, F.lit(":"))
    return F.when(F.startswith(local_id, prefix), column(local_id)).otherwise(
        F.concat(prefix, local_id)
    )


def infer_agency(
    stop_id: ColumnOrName,
    route_id: ColumnOrName,
    aliases: Mapping[str, str] | None = None,
) -> Column:
    """Return the uppercased prefix of the stop id, falling back to that of the route id, then to "Unknown".

    `aliases` maps prefixes to display names, for operators that publish under multiple prefixes.
    """
    prefix = or_else(F.upper(id_prefix(stop_id, id_prefix(route_id))), "Unknown")
    return decode(prefix, aliases or {}, otherwise=prefix)


def watched_agency(name: ColumnOrName, watched: Sequence[str]) -> Column:
    """The first watched agency that contains `name` or is contained in it, ignoring case; else OTHER."""
    upper_name = F.upper(name)
    rules = [
        (
            upper_name.contains(agency.upper())
            | F.lit(agency.upper()).contains(upper_name),
            agency,
        )
        for agency in watched
    ]
    return first_match(rules, otherwise="OTHER")


def path_agency(path: ColumnOrName) -> Column:
    """Return the path segment after the first `gtfs` segment, or "UNKNOWN" if there is none."""
    segments = F.split(path, "/")
    gtfs_position = F.array_position(segments, "gtfs").cast("int")
    return or_else(F.when(gtfs_position > 0, F.get(segments, gtfs_position)), "UNKNOWN")


def _as_list(agency: str | Sequence[str]) -> list[str]:
    return [agency] if isinstance(agency, str) else list(agency)
