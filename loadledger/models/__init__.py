"""Lightweight models trained on the feed and the audit logs."""
