"""Headings in degrees to the 32-point compass, and compass names back to degrees.

Sector ``i`` (0..31, clockwise from north) is centred on ``i * 11.25`` degrees and covers the
half-open interval ``[centre - 5.625, centre + 5.625)``; north wraps around as
``[354.375, 360] + [0, 5.625)``. All classification is arithmetic on built-in expressions
plus a constant array, so it runs inside generated code with no join and no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_name

SECTOR_WIDTH = 11.25
HALF_SECTOR = SECTOR_WIDTH / 2

# The 32 compass points in clockwise order from north: full name, abbreviation and the
# traditional Mediterranean wind name of each point.
COMPASS_POINTS = [
    ("north", "N", "Tramontana"),
    ("north by east", "NbE", "Quarto di Tramontana verso Greco"),
    ("north-northeast", "NNE", "Greco-Tramontana"),
    ("northeast by north", "NEbN", "Quarto di Greco verso Tramontana"),
    ("northeast", "NE", "Greco"),
    ("northeast by east", "NEbE", "Quarto di Greco verso Levante"),
    ("east-northeast", "ENE", "Greco-Levante"),
    ("east by north", "EbN", "Quarto di Levante verso Greco"),
    ("east", "E", "Levante"),
    ("east by south", "EbS", "Quarto di Levante verso Scirocco"),
    ("east-southeast", "ESE", "Levante-Scirocco"),
    ("southeast by east", "SEbE", "Quarto di Scirocco verso Levante"),
    ("southeast", "SE", "Scirocco"),
    ("southeast by south", "SEbS", "Quarto di Scirocco verso Ostro"),
    ("south-southeast", "SSE", "Ostro-Scirocco"),
    ("south by east", "SbE", "Quarto di Ostro verso Scirocco"),
    ("south", "S", "Ostro"),
    ("south by west", "SbW", "Quarto di Ostro verso Libeccio"),
    ("south-southwest", "SSW", "Ostro-Libeccio"),
    ("southwest by south", "SWbS", "Quarto di Libeccio verso Ostro"),
    ("southwest", "SW", "Libeccio"),
    ("southwest by west", "SWbW", "Quarto di Libeccio verso Ponente"),
    ("west-southwest", "WSW", "Ponente-Libeccio"),
    ("west by south", "WbS", "Quarto di Ponente verso Libeccio"),
    ("west", "W", "Ponente"),
    ("west by north", "WbN", "Quarto di Ponente verso Maestro"),
    ("west-northwest", "WNW", "Maestro-Ponente"),
    ("northwest by west", "NWbW", "Quarto di Maestro verso Ponente"),
    ("northwest", "NW", "Maestro"),
    ("northwest by north", "NWbN", "Quarto di Maestro verso Tramontana"),
    ("north-northwest", "NNW", "Maestro-Tramontana"),
    ("north by west", "NbW", "Quarto di Tramontana verso Maestro"),
]


def sector_bounds(i: int) -> tuple[float, float, float]:
    """``(minimum, direction, maximum)`` bearings of sector ``i``."""
    direction = i * SECTOR_WIDTH
    minimum = (direction - HALF_SECTOR) % 360.0
    return minimum, direction, direction + HALF_SECTOR


def compass_rows() -> list[tuple]:
    """The lookup as rows ``(index, point, abbr, wind_point, minimum, direction, maximum)``."""
    return [(i, p, a, w, *sector_bounds(i)) for i, (p, a, w) in enumerate(COMPASS_POINTS)]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_heading(heading) -> Column:
    """``heading - 360 * floor(heading / 360)`` in ``[0, 360]``; NULL for NaN, infinity, NULL."""
    h = _col(heading).cast("double")
    finite = ~F.isnan(h) & (F.abs(h) < F.lit(float("inf")))
    turns = h / F.lit(360.0)
    whole = F.when(F.abs(turns) < F.lit(2.0**53), F.floor(turns).cast("double")).otherwise(turns)  # larger ones have no fraction
    return F.when(finite, h - F.lit(360.0) * whole)


def sector_index(heading) -> Column:
    """The sector 0..31 holding ``heading``; NULL when the heading is not a finite number.

    The first guess ``floor((x + 5.625) / 11.25)`` can be off by one next to a boundary because
    of rounding, so it is checked against the exact boundaries ``i * 11.25 - 5.625`` (all exact
    in binary floating point) and corrected before wrapping 32 to north.
    """
    x = normalized_heading(heading)
    guess = F.floor((x + F.lit(HALF_SECTOR)) / F.lit(SECTOR_WIDTH))
    lower = guess.cast("double") * F.lit(SECTOR_WIDTH) - F.lit(HALF_SECTOR)
    upper = lower + F.lit(SECTOR_WIDTH)
    exact = (F.when(x < lower, guess - 1)
              .when(x >= upper, guess + 1)
              .otherwise(guess))
    return F.pmod(exact, F.lit(32)).cast("int")


def _lookup_array() -> Column:
    return F.array(*[
        F.struct(F.lit(p).alias("point"), F.lit(a).alias("abbr"), F.lit(w).alias("wind_point"),
                 F.lit(mn).alias("minimum"), F.lit(d).alias("direction"), F.lit(mx).alias("maximum"))
        for _, p, a, w, mn, d, mx in compass_rows()
    ])


def compass_sector(heading) -> Column:
    """The full lookup row of ``heading``'s sector as a struct
    ``point, abbr, wind_point, minimum, direction, maximum`` (NULL for unusable headings)."""
    idx = sector_index(heading)
    return F.when(idx.isNotNull(), F.get(_lookup_array(), idx))


def compass_point(heading) -> Column:
    """The full name of ``heading``'s sector, e.g. 'south-southwest' for 200 degrees."""
    idx = sector_index(heading)
    return F.get(F.array(*[F.lit(p) for p, _, _ in COMPASS_POINTS]), idx)


def compass_abbr(heading) -> Column:
    """The abbreviation of ``heading``'s sector, e.g. 'SSW' for 200 degrees."""
    idx = sector_index(heading)
    return F.get(F.array(*[F.lit(a) for _, a, _ in COMPASS_POINTS]), idx)


def _name_map() -> Column:
    entries = {}
    for i, (point, abbr, _) in enumerate(COMPASS_POINTS):
        entries[point.replace("-", " ")] = i * SECTOR_WIDTH
        entries[abbr.lower()] = i * SECTOR_WIDTH
    return F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), F.lit(float(v)))])


def compass_degrees(point) -> Column:
    """The centre bearing of a compass point given by name or abbreviation.

    Matching trims, ignores case and reads '_' and '-' as spaces ('north_by_east',
    'North-Northeast', 'nbe'); unknown text such as 'variable' gives NULL.
    """
    return F.try_element_at(_name_map(), normalize_name(_col(point)))
