"""Names of the metadata columns that the library adds to a feed's source columns."""

# Provenance, stored with every Bronze row.
SNAPSHOT_DATE = "snapshot_date"
SOURCE_FILE = "source_file"
INGESTED_AT = "ingested_at"
CORRUPTED = "_corrupted"

# Added when building Silver and quarantine.
EVENT_DATE = "event_date"
EFFECTIVE_AT = "effective_at"
FAILED_RULES = "failed_rules"
FIRST_DELIVERED = "first_delivered"
LAST_DELIVERED = "last_delivered"

# SCD Type 2 validity columns.
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"

# Operation in a change set: 1 for an insert, -1 for a delete.
CHANGE_TYPE = "_change"

RESERVED_COLUMNS = frozenset(
    (SNAPSHOT_DATE, SOURCE_FILE, INGESTED_AT, CORRUPTED)
    + (EVENT_DATE, EFFECTIVE_AT, FAILED_RULES, FIRST_DELIVERED, LAST_DELIVERED)
    + (VALID_FROM, VALID_TO, IS_CURRENT, CHANGE_TYPE)
)
