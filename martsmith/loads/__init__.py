"""Loads into staging and core tables: full reloads, keyed merges, file loads, history."""
