"""Declared schemas of the landed input tables and of the stored output tables.

Every reader uses these, so no schema is inferred and an absent optional column
becomes a typed NULL rather than a missing column.
"""

from __future__ import annotations

from pyspark.sql.types import StructType


def ddl(text: str) -> str:
    """A schema as DDL text; readers and ``createDataFrame`` accept it directly."""
    return " ".join(text.split())


def struct(text: str) -> StructType:
    """Parse DDL text into a StructType (needs an active session)."""
    return StructType.fromDDL(text)


def field_names(text: str) -> list[str]:
    """Top-level column names of a DDL schema, without a session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(text + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(text[start:i].strip().split()[0].rstrip(":"))
            start = i + 1
    return names


def _strings(names: str) -> str:
    return ", ".join(f"{n} string" for n in names.split())


# Landed inputs, one table per source.
AREAS = ddl("area_ord int, area_code string, area_name string, lat double, lng double")
PRICE_PAID = ddl(
    _strings(
        "transaction_id price date postcode property_type old_new duration paon saon street "
        "locality town district county ppd_category record_status file_name"
    )
)
ENERGY_CERTIFICATES = ddl(
    _strings(
        "lmk_key postcode address1 address2 local_authority current_energy_rating "
        "potential_energy_rating current_energy_efficiency potential_energy_efficiency "
        "property_type built_form total_floor_area number_habitable_rooms construction_age_band "
        "main_heating_description walls_description lodgement_date"
    )
)
INCIDENTS = ddl(
    "id bigint, area_code string, request_month string, month string, category string, "
    "location struct<latitude: string, longitude: string, street: struct<id: bigint, name: string>>, "
    "location_type string, context string, outcome_status struct<category: string, date: string>, "
    "persistent_id string"
)
INCIDENT_CATEGORIES = ddl("url string, name string")
SCHOOL_REGISTER = ddl(
    _strings(
        "urn la_name establishment_name type_of_establishment establishment_status "
        "phase_of_education postcode ofsted_rating number_of_pupils easting northing"
    )
)
INSPECTIONS = ddl("urn string, overall_effectiveness string, file_name string, row_ord bigint")
POIS = ddl(
    "osm_id bigint, osm_type string, lat double, lon double, center struct<lat: double, lon: double>, "
    "tags map<string, string>"
)
STATIONS = ddl(
    "naptanId string, id string, commonName string, name string, stopType string, lat double, "
    "lon double, modes array<string>, lines array<string>"
)
JOURNEYS = ddl("station_id string, destination string, journeys array<struct<duration: int>>")
NOISE_LEVELS = ddl(
    "area_code string, name string, road_lden_db double, rail_lden_db double, air_lden_db double, "
    "road_lnight_db double, rail_lnight_db double, air_lnight_db double, "
    "pct_above_55db_road double, pct_above_65db_road double, notes string"
)
PRICE_INDEX = ddl(
    "release string, sheet string, sheet_ord int, row_ord bigint, "
    "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string"
)

LANDED_LINES = ddl("file_name string, line_ord bigint, line string")
LANDED_JSON = ddl(
    "answer_id bigint, source string, area_code string, month string, station_id string, destination string, "
    "page bigint, body string"
)

INPUTS: dict[str, str] = {
    "areas": AREAS,
    "price_paid": PRICE_PAID,
    "energy_certificates": ENERGY_CERTIFICATES,
    "incidents": INCIDENTS,
    "incident_categories": INCIDENT_CATEGORIES,
    "school_register": SCHOOL_REGISTER,
    "inspections": INSPECTIONS,
    "pois": POIS,
    "stations": STATIONS,
    "journeys": JOURNEYS,
    "noise_levels": NOISE_LEVELS,
    "price_index": PRICE_INDEX,
    "landed_lines": LANDED_LINES,
    "landed_json": LANDED_JSON,
}

# Cleaned national or in-area sales, the shape of every sales detail table.
SALES = ddl(
    "transaction_id string, price bigint, date timestamp_ntz, postcode string, property_type string, "
    "old_new string, duration string, paon string, saon string, street string, locality string, "
    "town string, district string, county string, ppd_category string, record_status string, "
    "file_name string, postcode_district string, postcode_sector string, year bigint, month string"
)
