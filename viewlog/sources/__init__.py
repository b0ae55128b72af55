"""Readers for the film tables and the members' raw CSV exports."""
