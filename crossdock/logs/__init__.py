"""Log shipping, archiving, parsing and analysis for sync runs."""
