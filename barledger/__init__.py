"""barledger: a Spark ledger of orders, warehouse costs and stock for a seller of bars.

Builds a line-level ledger from store order exports and warehouse invoices,
weekly summaries and statements for every store and week in one job, and
rolls saved reports up into reconciled multi-period statements.
"""

__version__ = "0.1.0"
