"""curvefold: asteroid light curves from survey catalogues, on Spark.

Turns catalogues of asteroid detections from several observing stations
into one time-ordered light curve per object: parse catalogue text,
resolve designations to canonical names, group detections into aligned
per-station arrays, crossmatch with a partner survey, attach predicted
positions, merge all stations and report on coverage and photometry.
Every step is a DataFrame-to-DataFrame function built from Spark built-ins.
"""

__version__ = "0.1.0"
