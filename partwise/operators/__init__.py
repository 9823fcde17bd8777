"""Reusable operators for any table or DataFrame: loads, maintenance and distributed algorithms."""
