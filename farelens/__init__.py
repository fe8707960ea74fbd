"""farelens: airfare curation and price analytics as Spark DataFrame jobs.

Saved search snapshots, raw JSON deliveries and result pages become one typed
offer table; the table is merged into a versioned history, published, checked,
and analysed (booking curves, price distributions, route features).
"""

__version__ = "0.1.0"
