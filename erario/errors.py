"""Errors raised by ingest and validation jobs."""

from __future__ import annotations


class IngestError(RuntimeError):
    """A landing file, report or price index could not be read."""


class ContractError(ValueError):
    """The ledger breaks its data contract.

    ``failures`` is the failure table (``coluna, verificacao, valor_falho, n``)
    as a DataFrame, ``sample`` a bounded list of its first rows and ``total``
    the number of failing (column, check, value) groups. ``result`` holds
    what an ingest job had counted before its check failed, when it has.
    """

    def __init__(self, message: str, failures=None, sample=None, total: int = 0):
        super().__init__(message)
        self.failures = failures
        self.sample = sample or []
        self.total = total
        self.result = None
