"""Inject a failure at a chosen commit to simulate losing a node mid-job."""

from __future__ import annotations

from shelflens.sinks.stored import StoredTable


class InjectedCommitError(Exception):
    pass


def inject_commit_failure(table: StoredTable, after_writing: bool) -> None:
    """Patch this table instance's ``commit`` to raise ``InjectedCommitError`` just before or just after the write."""
    original_commit = table.commit

    def failing_commit(*args):
        if after_writing:
            original_commit(*args)
        raise InjectedCommitError("stopped on purpose")

    table.commit = failing_commit
