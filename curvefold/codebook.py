"""Fixed vocabularies of the asteroid light-curve data model.

Everything that must stay equal to the catalogue's own conventions lives
here, written out plainly, so operators can take them as defaults and users
can pass their own.
"""

from __future__ import annotations

# The 22 columns of the detection catalogue, in file order.
CATALOG_COLUMNS = (
    "MJD_obs", "MJD_lc", "H", "dm", "filt", "m", "V", "m1AU", "delta", "R",
    "SOE", "phi0", "phi1", "x", "y", "obs", "kast", "ra", "dec", "dx", "dy", "tol",
)

# Catalogue columns held as text; every other catalogue column is a double.
TEXT_COLUMNS = ("filt", "obs", "kast")

# Exposure-id prefix of each primary station and its IAU observatory code.
STATION_PREFIXES = {"01": "T05", "02": "T08", "03": "W68", "04": "M22"}

# Band letter of the primary catalogue and its integer band id.
BAND_IDS = {"o": 3, "c": 4}

# IAU code of the partner survey's station.
PARTNER_STATION = "I41"

# Order in which station blocks are concatenated in a merged light curve.
STATION_ORDER = ("T05", "T08", "W68", "M22", "I41")

# Offset between Julian Date and Modified Julian Date, in days.
JD_MINUS_MJD = 2400000.5

# MJD of 1970-01-01T00:00 UTC, the Unix epoch.
MJD_UNIX_EPOCH = 40587.0

# Scale applied to offsets in arcseconds (one arcsecond per unit).
OFFSET_SCALE = 1.0

# Light-curve columns built from catalogue columns, in output order.
CURVE_COLUMNS = (
    "cjd_obs", "cjd_lc", "cmagpsf", "csigmapsf", "cra", "cdec", "ctol",
    "cSOE", "cdx", "cdy", "cfid", "ciauobs",
)

# Predicted-geometry columns of the ephemeris table.
EPHEMERIS_COLUMNS = ("RA", "DEC", "Phase", "Elong", "px", "py", "pz", "vx", "vy", "vz")

# Columns of a prepared partner-survey light curve, in output order.
PARTNER_CURVE_COLUMNS = (
    "cjd_obs", "cmagpsf", "csigmapsf", "cfid", "cra", "cdec", "cdx", "cdy", "ciauobs",
)

# Array columns of a merged light curve, in output order.
MERGED_COLUMNS = CURVE_COLUMNS + EPHEMERIS_COLUMNS
