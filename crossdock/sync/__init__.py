"""The production sync: creating requests, delivering them and recording progress."""
