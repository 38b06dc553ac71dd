"""Desk-wide constants, gathered in one frozen object so jobs can override them."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DeskConfig:
    """Settings that decide what the reconciliation computes.

    The defaults describe the desk the reports were written for: its stable
    coins, the EUR base currency, the 2000 break threshold, the monitor's
    default limits, the roles of its accounts and the funding-fee ledger rows.
    """

    # Stable assets; every other asset is crypto. EUR is the base currency and
    # the other four are USD stables.
    stables: tuple[str, ...] = ("EUR", "FDUSD", "USD", "USDC", "USDT")
    base_currency: str = "EUR"
    # Absolute nominal move above which a position change is large, and above
    # which its unexplained residual is a break (strict comparison).
    break_threshold: float = 2000.0
    # Monitor limits used when an asset has no limit of its own.
    default_pnl_limit: float = -1.0
    default_delta_limit: float = 100.0
    # Account roles.
    trading_account: str = "SI"
    yield_account: str = "YIELD_FARM"
    bank_account: str = "BANK"
    client_account: str = "CLIENT"
    custody_account: str = "CLIENT_CUSTODY"
    # Settlement asset of the trading account and the funding-fee sub type.
    settlement_asset: str = "USDT"
    fee_sub_type: str = "FUNDING_FEE"
    # Hour of the daily reconciliation cut-off.
    cutoff_hour: int = 22
    # Points of history shown for each flagged asset.
    trailing_points: int = 20
    # Profit band as a share of executed quote volume.
    profit_band_low: float = 0.8
    profit_band_high: float = 1.0
    # Largest small-side table (rows) that may be broadcast to every task.
    max_broadcast_rows: int = 1_000_000
    # Width of one seq bucket for the two-phase running balance.
    balance_bucket_width: int = 65_536

    @property
    def usd_stables(self) -> tuple[str, ...]:
        return tuple(s for s in self.stables if s != self.base_currency)


DEFAULT_CONFIG = DeskConfig()

# The four asset buckets of the equity overview, in report order.
BUCKETS = ("crypto", "stable", "usd_stable", "eur_stable")
