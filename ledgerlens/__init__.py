"""ledgerlens: on-chain analytics as Spark DataFrame jobs.

The package turns decoded blockchain feeds (EVM transactions, gas records,
native and token transfers, contract creations, prices and address labels, plus
Solana transactions and transfers) into reports: active and new addresses,
daily growth metrics, gas and fee totals by period, large-transfer reports,
token supply and valuation, deployer scorecards, holder balances, graph
analytics and streaming alerts.

Layout:

* ``ledgerlens.sources``   -- typed table loading, address normalisation, the
  ``as_of`` cut, de-duplication and validation.
* ``ledgerlens.functions`` -- column-level helpers (wei strings, rounding,
  UTC day boundaries, reporting periods).
* ``ledgerlens.operators`` -- DataFrame-in / DataFrame-out building blocks.
* ``ledgerlens.plans``     -- complete jobs that read a data folder and return
  a report DataFrame; each takes ``(spark, data_dir, **options)``.
* ``ledgerlens.streaming`` -- Structured Streaming jobs over the transfer feeds.
"""

from ledgerlens.functions.timeutil import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
