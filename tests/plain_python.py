"""Unoptimised reference implementations of logic that SQL can't express, using only the standard library."""

from __future__ import annotations

import csv
import json
import math
import re
from datetime import datetime

import pyarrow.parquet as pq


def read_uploaded_files(source, *folders):
    rows = pq.read_table(f"{source}/staged_files.parquet").to_pylist()
    return {
        row["file_path"]: row["content"] for row in rows if row["folder"] in folders
    }


def read_csv(content):
    """Return the header, the accepted records (with null tokens as None) and the rejected record count."""
    lines = [line for line in content.splitlines() if line.strip()]
    header, *records = [
        [field.strip() for field in row]
        for row in csv.reader(lines, skipinitialspace=True)
    ] or [[]]
    well_formed = [record for record in records if len(record) == len(header)]
    accepted = [
        [None if field in ("", "NULL", "null") else field for field in record]
        for record in well_formed
    ]
    return header, accepted, len(records) - len(well_formed)


def cast_value(text, data_type):
    if text is None or data_type == "string":
        return text
    if data_type == "bigint":
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        if data_type == "timestamp":
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return float(text) if set(text) <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def infer_column_type(values):
    non_null = [text for text in values if text is not None]
    dtypes = ("bigint", "double", "boolean", "timestamp") if non_null else ()
    return next(
        (
            dtype
            for dtype in dtypes
            if all(cast_value(text, dtype) is not None for text in non_null)
        ),
        "string",
    )


def read_named_records(files):
    """Yield the file path and a dict keyed by lowercase column name for each accepted record."""
    for path, content in files.items():
        header, records, _ = read_csv(content)
        yield from (
            (path, dict(zip(map(str.lower, header[::-1]), record[::-1])))
            for record in records
        )


def expected_copy_rows(files, column_types):
    return [
        (
            path,
            *[
                cast_value(record.get(name), dtype)
                for name, dtype in column_types.items()
            ],
        )
        for path, record in read_named_records(files)
    ]


def read_json(content):
    """Return the parse status and the documents of a JSON file."""
    duplicate_key_flags = []

    def build_object(pairs):
        duplicate_key_flags.append(len(dict(pairs)) < len(pairs))
        return dict(pairs)

    try:
        value = json.loads(content, object_pairs_hook=build_object)
    except ValueError:
        return "malformed", []
    return (
        ("duplicate_key", [])
        if any(duplicate_key_flags)
        else ("ok", value if isinstance(value, list) else [value])
    )


def _get_number(container, key):
    try:
        return float(container[key]) if type(container[key]) in (int, float) else None
    except (LookupError, TypeError):
        return None


def extract_pois(files):
    for path, content in files.items():
        for document in read_json(content)[1]:
            for category, points in (
                document.items() if isinstance(document, dict) else ()
            ):
                for point in points if isinstance(points, list) else ():
                    lat_key, lon_key = (
                        ("lat", "lon") if isinstance(point, dict) else (0, 1)
                    )
                    yield path, category, _get_number(point, lat_key), _get_number(
                        point, lon_key
                    )


def extract_geojson_points(files):
    for path, content in files.items():
        for collection in read_json(content)[1]:
            for index, feature in enumerate(collection.get("features") or (), 1):
                geometry, tags = (
                    feature.get("geometry") or {},
                    feature.get("properties") or {},
                )
                if geometry.get("type") == "Point":
                    lat_lon = [
                        _get_number(geometry.get("coordinates"), axis)
                        for axis in (1, 0)
                    ]
                    yield path, index, tags.get("amenity"), tags.get("shop"), tags.get(
                        "name"
                    ), *lat_lon


def sphere_km(start, end):
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(math.sqrt(haversine), 1))


def vincenty_km(start, end):
    """Return the WGS-84 geodesic distance in km (Vincenty, 1975). Not suitable for nearly antipodal points."""
    if start == end:
        return 0.0
    semi_major = 6378.137
    flattening = 1 / 298.257223563
    semi_minor = semi_major * (1 - flattening)
    u1, u2 = (
        math.atan((1 - flattening) * math.tan(math.radians(lat)))
        for lat, _ in (start, end)
    )
    lam = delta_lon = math.radians(end[1] - start[1])
    for _ in range(12):
        north = math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(
            lam
        )
        sin_sigma = math.hypot(math.cos(u2) * math.sin(lam), north)
        cos_sigma = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(
            u2
        ) * math.cos(lam)
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_sigma
        cos_sq_alpha = 1 - sin_alpha**2
        cos_2sigma_m = (
            cos_sigma - 2 * math.sin(u1) * math.sin(u2) / cos_sq_alpha
            if cos_sq_alpha
            else 0
        )
        c = flattening / 16 * cos_sq_alpha * (4 + flattening * (4 - 3 * cos_sq_alpha))
        lam = delta_lon + (1 - c) * flattening * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    u_sq = cos_sq_alpha * (semi_major**2 - semi_minor**2) / semi_minor**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    return (
        semi_minor
        * a
        * (
            sigma
            - b
            * sin_sigma
            * (cos_2sigma_m + b / 4 * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    )
