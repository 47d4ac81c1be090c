"""Report functions that take a SparkSession and a directory and return a DataFrame.

Star schema reports accept either a gold directory or a directory of staging tables and snapshots, from which they
derive only the data they need. Reports on landing or staging data take the directory containing those tables.
"""
