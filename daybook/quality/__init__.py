"""Data quality reports for deciding whether a source drop can be trusted."""
