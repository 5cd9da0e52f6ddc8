"""DataFrame operators: the report's rules, joins and de-duplication, its summaries,
profiles and data checks of the extracts, cursor handling, and skew-safe joins."""
