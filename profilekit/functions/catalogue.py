"""Expressions for the hourly snapshot file catalogue and the simulation calendar.

The simulation uses a 365-day (no-leap) calendar, which Spark timestamps do not support. Time is stored as an
``hour_index`` since the start of year 3 and formatted as ``YYYY-MM-DD-SSSSS``, ending in the second of the day.
"""

import calendar
import re
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_add,
    floor,
    get,
    lit,
    lpad,
    pmod,
    struct,
    substring,
    substring_index,
    when,
)

from profilekit.functions.vectors import literal_array

INPUT_SIDE, OUTPUT_SIDE = SIDES = ("mli", "mlo")

NON_LEAP_YEAR = 2001
DAYS_PER_MONTH = tuple(
    calendar.monthrange(NON_LEAP_YEAR, month)[1] for month in range(1, 13)
)
DAYS_BEFORE_MONTH = tuple(accumulate(DAYS_PER_MONTH[:-1], initial=0))
DAYS_PER_YEAR = sum(DAYS_PER_MONTH)
HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
EPOCH_YEAR = 3

ROOT_FOLDER = "train"
UNMATCHED_MONTH = "stray"
# Snapshot paths end in a fixed-width suffix; each placeholder gives one field's offset and width.
PATH_SUFFIX_TEMPLATE = "III.YYYY-MM-DD-SSSSS.nc"
DAY_PATTERN = "(?:0[1-9]|[12][0-9]|3[01])(?<!02-29|02-30|(?:02|04|06|09|11)-31)"
SECOND_PATTERN = "|".join(
    f"{hour * SECONDS_PER_HOUR:05d}" for hour in range(HOURS_PER_DAY)
)


def _extract_path_field(path: Column, placeholder: str) -> Column:
    return substring(
        path,
        PATH_SUFFIX_TEMPLATE.index(placeholder) - len(PATH_SUFFIX_TEMPLATE),
        len(placeholder),
    )


def _extract_time_fields(path: Column) -> list[Column]:
    return [
        _extract_path_field(path, placeholder).try_cast("int")
        for placeholder in ("YYYY", "MM", "DD", "SSSSS")
    ]


def path_side(path: Column) -> Column:
    """Extract the side (``mli`` for input, ``mlo`` for output). Assumes the path matches the snapshot pattern."""
    return _extract_path_field(path, "III")


def day_index(hour_index: Column) -> Column:
    """Convert an hour index to a day index with the same epoch."""
    return floor(hour_index / HOURS_PER_DAY).cast("int")


def sim_hour(hour_index: Column) -> Column:
    """Format an hour index as ``YYYY-MM-DD-SSSSS``."""
    day = day_index(hour_index)
    year = floor(day / DAYS_PER_YEAR) + EPOCH_YEAR
    non_leap_date = date_add(
        lit(f"{NON_LEAP_YEAR}-01-01").cast("date"), pmod(day, DAYS_PER_YEAR)
    )
    return concat_ws(
        "-",
        lpad(year.cast("string"), 4, "0"),
        substring_index(non_leap_date.cast("string"), "-", -2),
        lpad(
            (pmod(hour_index, HOURS_PER_DAY) * SECONDS_PER_HOUR).cast("string"), 5, "0"
        ),
    )


def sim_month(hour: Column) -> Column:
    """Extract ``YYYY-MM`` from a formatted simulation hour."""
    return substring_index(hour, "-", 2)


@dataclass(frozen=True)
class Catalogue:
    """The expected snapshot files of a simulation, stored at ``train/<month>/<prefix>.<side>.<hour>.nc``.

    Each hour from the start of ``first_year`` through January of ``last_year`` has an input and an output file.
    """

    prefix: str = "sim"
    first_year: int = 3
    last_year: int = 9

    def __post_init__(self):
        if "/" in self.prefix or not 1 <= self.first_year <= self.last_year < min(
            self.first_year + 100, 10_000
        ):
            raise ValueError(
                "the prefix may hold no slash, and the years must rise from 1 on, by less than a century"
            )

    @property
    def n_months(self) -> int:
        """The number of months in the catalogue."""
        return 12 * (self.last_year - self.first_year) + 1

    @property
    def hours(self) -> range:
        """The range of ``hour_index`` values in the catalogue."""
        first, last = (
            HOURS_PER_DAY * DAYS_PER_YEAR * (year - EPOCH_YEAR)
            for year in (self.first_year, self.last_year)
        )
        return range(first, last + HOURS_PER_DAY * DAYS_PER_MONTH[0])

    def path(self, hour: Column, side: Column) -> Column:
        """Build the snapshot file path for a formatted hour and side."""
        file_name = concat_ws(".", lit(self.prefix), side, hour, lit("nc"))
        return concat_ws("/", lit(ROOT_FOLDER), sim_month(hour), file_name)

    def _matches(self, path: Column, month_pattern: str, hour_pattern: str) -> Column:
        return path.rlike(
            rf"\A{ROOT_FOLDER}/({month_pattern})/{re.escape(self.prefix)}\.ml[io]\.{hour_pattern}\.nc\z"
        )

    def has(self, path: Column) -> Column:
        """Check whether the path is in the catalogue, with a valid timestamp that matches its month directory."""
        full_year_patterns = (
            f"{year:04d}-(?:0[1-9]|1[0-2])"
            for year in range(self.first_year, self.last_year)
        )
        month_pattern = "|".join([*full_year_patterns, f"{self.last_year:04d}-01"])
        return self._matches(
            path, month_pattern, rf"\1-{DAY_PATTERN}-(?:{SECOND_PATTERN})"
        )

    def parse(self, path: Column) -> Column:
        """Parse a path into a struct of side and unvalidated time fields, or null if the format does not match."""
        names = ("year_no", "month_no", "day_no", "second_no")
        time_fields = [
            field.alias(name)
            for field, name in zip(_extract_time_fields(path), names, strict=True)
        ]
        matches_pattern = self._matches(
            path, "[0-9]{4}-[0-9]{2}", "[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{5}"
        )
        return when(
            matches_pattern, struct(path_side(path).alias("side"), *time_fields)
        )

    def hour_index(self, path: Column) -> Column:
        """Return the path's hour index, or null if it is not in the catalogue."""
        year, month, day, second = _extract_time_fields(path)
        days = (
            (year - EPOCH_YEAR) * DAYS_PER_YEAR
            + get(literal_array(DAYS_BEFORE_MONTH, "int"), month - 1)
            + day
            - 1
        )
        return when(
            self.has(path),
            days * HOURS_PER_DAY + (second / SECONDS_PER_HOUR).cast("int"),
        )

    def fetch_order(self, path: Column) -> Column:
        """Return the path's zero-based position ordered by hour and side, or null if it is not in the catalogue."""
        return (self.hour_index(path) - self.hours.start) * len(SIDES) + (
            path_side(path) == OUTPUT_SIDE
        ).cast("int")

    def month_or_stray(self, path: Column) -> Column:
        """Return the path's ``YYYY-MM``, or ``stray`` if it is not in the catalogue."""
        return when(self.has(path), _extract_path_field(path, "YYYY-MM")).otherwise(
            UNMATCHED_MONTH
        )


CATALOGUE = Catalogue()
