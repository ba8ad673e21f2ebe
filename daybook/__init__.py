"""Daybook turns messy daily file drops into analysis-ready tables using Apache Spark."""

from daybook.declaration import (
    DeclarationError,
    DimensionFeed,
    EventFeed,
    Rule,
    at_least,
    required,
)
from daybook.feeds import PLAYS, USERS
from daybook.plans.loads import CannotRestate, Locations, load_day, open_load
from daybook.sources.landing import MissingDrop

__all__ = [
    "PLAYS",
    "USERS",
    "CannotRestate",
    "DeclarationError",
    "DimensionFeed",
    "EventFeed",
    "Locations",
    "MissingDrop",
    "Rule",
    "at_least",
    "load_day",
    "open_load",
    "required",
]
