"""The star schema: dimensions, bridge tables and the daily popularity fact table."""
