"""Structured Streaming jobs: continuous ingest of landed extracts, ticket upserts and report upkeep."""

from __future__ import annotations


def batch_limit(max_files: int | None, max_bytes: int | None) -> dict[str, str]:
    """Options of a file stream that bound a batch by its size if ``max_bytes`` is given, else by its number of files.

    A batch has fixed costs, so many small files are better taken by size.
    """
    return {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {"maxFilesPerTrigger": str(max_files)}
