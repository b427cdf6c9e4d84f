"""Reusable DataFrame operators for building plans, jobs and reports."""
