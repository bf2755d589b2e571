"""Geo-point parsing: ``"lat,lon"`` text into validated numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.binding import let

_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Exactly two comma-separated finite decimals, white space allowed around each.
_POINT = rf"^\s*({_NUMBER})\s*,\s*({_NUMBER})\s*\z"


def point_pair(location: Column) -> Column:
    """``array(lat, lon)`` of doubles, or null unless the text is a valid point.

    Valid: two numbers, latitude first within [-90, 90], longitude within
    [-180, 180], bounds included. ``NaN``, empty parts and a third part are invalid.
    The text is matched once and the pair is bound once per row.
    """
    pair = F.when(location.rlike(_POINT), F.split(location, ",").try_cast("array<double>"))

    def checked(p: Column) -> Column:
        return F.when(p[0].between(-90.0, 90.0) & p[1].between(-180.0, 180.0), p)

    return let(pair, checked)


def is_valid_point(location: Column) -> Column:
    """True when ``location`` is a valid ``lat,lon`` point (see :func:`point_pair`)."""
    return point_pair(location).isNotNull()
