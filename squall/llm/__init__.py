"""Operators for preparing text corpora: archives, search, joins, scans, language and tokens."""
