"""Parse game tags in Portable Game Notation (PGN).

A tag is a line that starts with ``[Name "value"]``. Lines end at LF or CR, names are
case-sensitive, and the value is read verbatim up to the last ``"]`` on the line. If a record has
duplicate tag names, the first occurrence is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A record starts wherever this prefix follows LF. The trailing space avoids matching `[EventDate`.
RECORD_START = "[Event "

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"
_TIME_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _line_start_pattern(literal: str) -> str:
    """Build a regex that matches ``literal`` at the start of a line.

    Placing the lookbehind after the literal lets the regex engine skip ahead through the text.
    """
    return rf"\Q{literal}\E(?<![^\r\n]\Q{literal}\E)"


def extract_tag_values(text: Column, name: str) -> Column:
    """Extract the values of all tags called ``name`` from ``text``, in order."""
    return F.regexp_extract_all(
        text, F.lit(_line_start_pattern(f'[{name} "') + r'([^\r\n]*)"\]'), 1
    )


def extract_raw_tag_values(text: Column, name: str) -> Column:
    """Extract the rest of each line that starts with ``[name "``, even if the tag is unclosed."""
    return F.regexp_extract_all(
        text, F.lit(_line_start_pattern(f'[{name} "') + r"([^\r\n]*)"), 1
    )


def tag(record: Column, name: str) -> Column:
    """Return the value of the record's tag ``name``, or null if it is missing."""
    return F.get(extract_tag_values(record, name), 0)


def extract_tag_lines(record: Column, names: Sequence[str]) -> Column:
    """Reduce the record to the lines that start with one of the tags in ``names``."""
    pattern = rf'{_line_start_pattern("[")}(?:{"|".join(names)}) "[^\r\n]*'
    return F.array_join(F.regexp_extract_all(record, F.lit(pattern), 0), "\n")


def extract_all_tags(record: Column) -> Column:
    """Extract every tag of the record as ``Name "value``, preserving order and duplicates."""
    pattern = _line_start_pattern("[") + r'([A-Za-z0-9_]++ "[^\r\n]*)"\]'
    return F.regexp_extract_all(record, F.lit(pattern), 1)


def extract_tag_names(tags: Column) -> Column:
    """Extract the name of each tag returned by :func:`extract_all_tags`."""
    return F.transform(tags, lambda raw_tag: F.substring_index(raw_tag, " ", 1))


def build_tag_map(tags: Column, names: Column) -> Column:
    """Map each tag name to its first value, given :func:`extract_all_tags` and their ``names``."""
    values = F.zip_with(
        tags, names, lambda raw_tag, name: F.substr(raw_tag, F.octet_length(name) + 3)
    )
    distinct_names = F.array_distinct(names)
    first_values = F.filter(
        values, lambda _, i: F.array_position(names, names[i]) == i + 1
    )
    has_duplicates = F.size(distinct_names) < F.size(names)
    return F.map_from_arrays(
        distinct_names, F.when(has_duplicates, first_values).otherwise(values)
    )


def move_text(record: Column) -> Column:
    """Extract the record's non-tag lines, joined by spaces."""
    # Normalize line endings to LF so that `.` can match the rest of a line, which is twice as fast.
    text = F.concat(F.lit("\n"), F.replace(record, F.lit("\r"), F.lit("\n")))
    return F.array_join(
        F.regexp_extract_all(text, F.lit(r"(?d)\n[ \t]*+([^\[\n].*)"), 1), " "
    )


def tag_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy.MM.dd`` format, returning null if it is invalid."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.replace(text, F.lit("."), F.lit("-")).try_cast("date"),
    )


def parse_tag_timestamp(date: Column, time_text: Column) -> Column:
    """Combine ``date`` and a strict ``HH:mm:ss`` time into a timestamp, or null if invalid."""
    timestamp_text = F.concat(date.cast("string"), F.lit(" "), time_text)
    return F.when(
        time_text.rlike(_TIME_PATTERN), timestamp_text.try_cast("timestamp_ntz")
    )
