"""Structured Streaming versions of the report: exactly-once report rows per Monday run,
running counts, case de-duplication and late-row flags."""
