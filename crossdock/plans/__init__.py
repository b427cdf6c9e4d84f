"""The transfer plan and its variants."""
