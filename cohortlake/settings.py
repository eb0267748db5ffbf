"""Run parameters shared by the extraction, harmonization and file jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

UTC = _dt.timezone.utc


@dataclass(frozen=True)
class Settings:
    """Parameters of a trial release.

    id_prefix: prefix of minted loader keys (``<prefix>-SP-<bsn>`` and so on).
    cipher_key: rotation applied by the identifier pseudonymization.
    default_trial_id: trial id used by the arm loader table when the column is absent.
    guid_prefix: prefix of file GUIDs.
    uuid_domain: domain whose name-based UUID roots the file UUID namespace.
    cutoff: boundary between stored and newly landed documents for incremental runs.
    concurrent_writes: number of output tables a job writes at the same time. Each table is its own
        Spark job; running a few at once keeps executors busy while one job waits on its last tasks.
    """

    id_prefix: str = "KTX"
    cipher_key: int = 1
    default_trial_id: str = "NCT02465060"
    guid_prefix: str = "dg.TEST/"
    uuid_domain: str = "ktx.example.org"
    cutoff: _dt.datetime = field(default_factory=lambda: _dt.datetime(2026, 1, 1, tzinfo=UTC))
    concurrent_writes: int = 4


DEFAULT = Settings()
