"""atelier: booking and content-library analytics on Spark DataFrames.

The package turns the tables of a photo studio (clients, staff, rooms, tariff
packages, bookings, services, payments, CSV uploads, API requests) and of a
media library (members with collections and lists, content items, ratings)
into reports, validated imports, constraint checks, set-based mutations and
audit trails, in batch and in Structured Streaming.

Layout:

* ``sources``   - declared table schemas, typed readers, catalog tables,
                  CSV upload parsing, API request logs, the data generator.
* ``functions`` - reusable column expressions and skew-safe numbering.
* ``operators`` - generic building blocks: constraint checks, per-key patch
                  resolution, row insertion and reloads, JSON record checks.
* ``plans``     - the domain jobs (reports, imports, request application,
                  audit, analytics, models, equipment, the SQL surface, the
                  nightly run).
* ``streaming`` - the continuous versions of the request and audit jobs.
"""

__all__ = ["session"]
