"""Merge the fact table's small files, and drop the rows that corrections have superseded."""

import logging
from dataclasses import dataclass

from remitlens.defaults import TARGET_FILE_BYTES
from remitlens.sources.facts import FactTable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """Data file counts and sizes before and after compaction, and the folders left unused."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int
    unused_folders: list[str]


def compact_facts(
    facts: FactTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact the table in one validated commit, then delete superseded files written by this run.

    Files from earlier runs are never deleted; they are listed for a retention policy. The records
    of loaded files and applied changes are preserved, so replaying either remains idempotent.
    """
    stats_before = _get_file_count_and_bytes(facts)
    facts.compact(target_file_bytes)
    facts.update_catalog()
    facts.folder.expire()
    result = CompactionResult(
        *stats_before, *_get_file_count_and_bytes(facts), facts.folder.unused()
    )
    _log.info(
        "Compacted %d files of %d bytes into %d of %d; %d unused folders are left",
        *stats_before,
        result.files_after,
        result.bytes_after,
        len(result.unused_folders),
    )
    return result


def _get_file_count_and_bytes(facts: FactTable) -> tuple[int, int]:
    sizes = [
        file.size
        for path in facts.pieces()
        for file in (facts.folder.root / path).files()
    ]
    return len(sizes), sum(sizes)
