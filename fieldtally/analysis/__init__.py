"""Tabulations and extracts of survey answers for analysts."""
