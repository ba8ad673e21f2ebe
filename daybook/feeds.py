"""Feed declarations for the audio service."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from daybook.declaration import DimensionFeed, EventFeed, at_least, required


def _field(name: str, data_type: DataType, comment: str) -> StructField:
    return StructField(name, data_type, metadata={"comment": comment})


PLAYS = EventFeed(
    name="plays",
    schema=StructType(
        [
            _field("play_id", StringType(), "Id that the source gave the play"),
            _field("user_id", StringType(), "Account that listened"),
            _field("content_id", StringType(), "Track or episode"),
            _field("device_id", StringType(), "Phone, speaker or other player"),
            _field("played_at", TimestampType(), "Start of the play"),
            _field("created_at", TimestampType(), "Time of recording at the source"),
            _field("updated_at", TimestampType(), "Time of the last edit, if any"),
            _field("ms_played", LongType(), "Length of the play in milliseconds"),
        ]
    ),
    key=("play_id",),
    rules=(required("user_id"), at_least("ms_played", 0)),
    order=("created_at",),
    event_time="played_at",
)

# Matching a play across drops requires a non-null id.
PLAYS_WITH_REQUIRED_ID = replace(PLAYS, rules=(required("play_id"), *PLAYS.rules))

USERS = DimensionFeed(
    name="users",
    schema=StructType(
        [
            _field("user_id", StringType(), "Id of the account"),
            _field("email", StringType(), "Contact address"),
            _field("country", StringType(), "Two-letter country code"),
            _field("plan_tier", StringType(), "Subscription plan"),
            _field("created_at", TimestampType(), "Opening of the account"),
            _field("updated_at", TimestampType(), "Time of the last edit, if any"),
        ]
    ),
    key=("user_id",),
    rules=tuple(
        map(required, ("user_id", "email", "country", "plan_tier", "created_at"))
    ),
    tracked=("country", "plan_tier"),
    change_time=("updated_at", "created_at"),
)

# Users come first so that each day's accounts are loaded before its plays.
FEEDS = {feed.name: feed for feed in (USERS, PLAYS)}
