"""agendix: booking, billing and inventory analytics for appointment-based businesses, on Spark.

The package turns the tables of a salon chain (people, services, products, appointments,
invoices, stock alerts, change feeds and the raw API request log) into reports, set-based
business operations and change-driven derivations.

Layout:
    sources    typed scans of the tables, request-log parsing, JDBC snapshots, snapshot store, JSON export
    functions  column-level helpers (text keys, money, dates, JSON bodies)
    operators  reusable relational building blocks (change feeds, ordered decisions, graphs, joins)
    plans      the jobs themselves; each public job takes (spark, root, ...) and returns a DataFrame
    streaming  Structured Streaming versions of the change-driven jobs
"""

__version__ = "0.1.0"
