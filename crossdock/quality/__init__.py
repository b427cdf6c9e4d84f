"""Data quality checks for source data issues that cause the plan to transfer too little or too much."""
