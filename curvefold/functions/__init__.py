"""Column functions: time scales, code books, names and spherical offsets."""

from curvefold.functions.columns import (
    decode_station,
    decode_stations,
    distinct_stations,
    encode_band,
    encode_bands,
    filter_points_by_station,
    flag_misaligned,
    is_station_prefix,
    light_curve_length,
    literal_map,
    misaligned,
    mjd_of_timestamp,
    mjd_to_jd,
    mjd_to_jd_array,
    month_of_mjd,
    night_of_jd,
    night_of_mjd,
    normalise_name,
    null_array,
    separation,
    spherical_offset,
    spherical_offsets,
    station_prefix,
)

__all__ = [
    "decode_station",
    "decode_stations",
    "distinct_stations",
    "encode_band",
    "encode_bands",
    "filter_points_by_station",
    "flag_misaligned",
    "is_station_prefix",
    "light_curve_length",
    "literal_map",
    "misaligned",
    "mjd_of_timestamp",
    "mjd_to_jd",
    "mjd_to_jd_array",
    "month_of_mjd",
    "night_of_jd",
    "night_of_mjd",
    "normalise_name",
    "null_array",
    "separation",
    "spherical_offset",
    "spherical_offsets",
    "station_prefix",
]
