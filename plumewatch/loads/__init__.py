"""Idempotent batch loads that build and maintain stored tables."""
