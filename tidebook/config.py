"""Exchange contract addresses and indexer configuration."""

from __future__ import annotations

import re
from dataclasses import dataclass, fields
from datetime import timedelta

# Sentinel for the native token, "no extension", and the counterparty of a mint or burn.
ZERO_ADDRESS = "0x" + "0" * 40


@dataclass(frozen=True)
class Contracts:
    """Addresses of the exchange's contracts, accepted in any case and normalised to lowercase."""

    core: str
    positions: str
    oracle: str
    twamm: str
    orders: str
    incentives: str
    wrappers: str
    mev_resist: str

    def __post_init__(self) -> None:
        for contract in fields(self):
            address = getattr(self, contract.name).lower()
            if not re.fullmatch("0x[0-9a-f]{40}", address):
                raise ValueError(
                    f"{contract.name} is not a contract address: {address!r}"
                )
            object.__setattr__(self, contract.name, address)


# The deployment that jobs index by default.
DEFAULT_CONTRACTS = Contracts(
    core="0x29f8f52d0181999e353fc815a873b04a86171af1",
    positions="0xf0db450b875e96a6ff01d2a53e3954cddcc08278",
    oracle="0x68aedb4c85bb56cbae12260a3eb952d6e35d59d5",
    twamm="0x0ea03c5eee0e989e09fd6205b9de649d067ce367",
    orders="0xce62c93d8922ee7323bffcd8a643cbde41672695",
    incentives="0xa503ade22cb7518765d7d6853f5308175ae54e5d",
    wrappers="0x804841548f510764c0235af69d7d447c5d0a9d78",
    mev_resist="0x77a543cef92514e848dc401e4750d2caace686f3",
)


@dataclass(frozen=True)
class IndexerConfig:
    """Indexer settings.

    Attributes:
        contracts: contracts whose logs are indexed.
        start_block: earlier blocks are neither indexed nor deleted. A fork below it orphans all indexed blocks.
        refresh_period: interval, in chain time, between refreshes of the rollups and market statistics.
        routes: fact tables to populate; ``None`` populates all sixteen.
        usual_reorg_depth: expected reorg depth in blocks. Deeper reorgs are still handled correctly, but
            require a full history scan.
        journal_depth: minimum journal retention, in block numbers; ``None`` disables pruning.
            Older duplicates are still detected, but a batch that needs to replay pruned messages fails.
        journals_all_logs: also retain unrouted logs, so that custom events can be indexed from the journal.
        keeps_run_log: record every startup, batch and refresh in the ``run_log`` and ``delivery_log`` tables.
    """

    contracts: Contracts = DEFAULT_CONTRACTS
    start_block: int = 0
    refresh_period: timedelta = timedelta(hours=12)
    routes: tuple[str, ...] | None = None
    usual_reorg_depth: int = 1000
    journal_depth: int | None = None
    journals_all_logs: bool = False
    keeps_run_log: bool = False

    @property
    def refresh_seconds(self) -> int:
        return int(self.refresh_period.total_seconds())
