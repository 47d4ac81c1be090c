"""Ingest JSON responses from the two source APIs into flat raw and staging tables.

The first source provides lists, credits and ratings. The second provides popularity, financials, companies, networks
and seasons, and identifies titles by ``ext_id``.
"""
