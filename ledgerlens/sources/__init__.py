"""Scans of landed inputs: tables, current landings and parsed documents."""
