"""Recommendations from an interaction log (``user_id``, ``content_id``, ``created_at``) and an item catalog.

The log is always aggregated to counts per item, or per user and item, before any join, so hot keys such as bots or
viral items do not cause data skew.
"""
