"""Spark jobs for the books of a chain of water-refill shops.

Each shop keeps a sales journal, a tank ledger (tanker deliveries, expenses,
deposits, calibrations), supply purchases, a product catalogue and a settings
sheet, all exported as loosely typed text.  The package parses those exports,
posts checkout and entry forms to the journals, and computes the shop reports:
daily takings in two currencies, stock, costs, profit and loss, cash
reconciliation, tank level and customer traffic.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own functions, so Catalyst can push filters and prune columns, and the work
runs on however many executors the session has.
"""

__version__ = "0.1.0"
