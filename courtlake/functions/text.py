"""Text parsing and labelling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtlake.functions.numeric import round_half_even_text

# Short labels of the basic shot zones used on zone bar charts.
ZONE_SHORT_LABELS = {
    "Above the Break 3": "ATB3",
    "In The Paint (Non-RA)": "Paint",
    "Restricted Area": "RA",
    "Left Corner 3": "LC3",
    "Right Corner 3": "RC3",
    "Mid-Range": "Mid",
    "Backcourt": "Back",
}


def minutes_played(minutes: Column | str) -> Column:
    """Parse ``M:SS`` / ``MM:SS`` text into minutes with one decimal.

    The value ``M + SS/60`` is rounded on its binary double value, ties to even
    (``0:03`` → 0.1, ``12:15`` → 12.2, ``12:45`` → 12.8).  NULL, empty,
    colon-less or non-digit text gives NULL.
    """
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    well_formed = m.rlike("^[0-9]+:[0-9]+$")
    mins = F.split_part(m, F.lit(":"), F.lit(1)).try_cast("double")
    secs = F.split_part(m, F.lit(":"), F.lit(2)).try_cast("double")
    value = mins + secs / F.lit(60.0)
    return F.when(well_formed, round_half_even_text(value).try_cast("double"))


def full_name(first: Column | str, family: Column | str) -> Column:
    """``first + ' ' + family`` exactly as landed; NULL if either part is NULL."""
    first = F.col(first) if isinstance(first, str) else first
    family = F.col(family) if isinstance(family, str) else family
    return F.concat(first, F.lit(" "), family)


def record_part(record: Column | str, index: int) -> Column:
    """Wins (``index`` 1) or losses (2) of a ``W-L`` record, as a bigint.

    NULL when the record is NULL, has no dash, or either part is not an integer.
    """
    r = F.col(record) if isinstance(record, str) else record
    wins, losses = (F.trim(F.split_part(r, F.lit("-"), F.lit(i))).try_cast("long") for i in (1, 2))
    readable = r.rlike("^ *[+]?[0-9]+ *- *[+]?[0-9]+ *(-|$)")
    return F.when(readable & wins.isNotNull() & losses.isNotNull(), wins if index == 1 else losses)


def month_key(date: Column | str) -> Column:
    """Calendar month of a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_label(date: Column | str) -> Column:
    """Calendar month of a date as ``Mon yyyy`` with English abbreviations."""
    return F.date_format(date, "MMM yyyy")


def zone_short_label(zone: Column | str) -> Column:
    """Short label of a basic shot zone; other zones keep their own text."""
    z = F.col(zone) if isinstance(zone, str) else zone
    pairs = []
    for name, label in ZONE_SHORT_LABELS.items():
        pairs += [F.lit(name), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), z), z)
