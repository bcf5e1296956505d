"""Campaign, reward and web-session analytics as Spark DataFrame jobs.

Subpackages:

* ``functions`` - Column expressions (time zones, route ids, exact rounding).
* ``sources``   - table readers, file and JDBC sinks, staging and bulk loads.
* ``operators`` - DataFrame-to-DataFrame transformations: sessions,
  attribution, reports, audits, upserts, insights, recommendations.
* ``plans``     - end-to-end jobs that take a session and a folder of tables.
* ``streaming`` - the same reports maintained over Structured Streaming.
"""

__version__ = "0.1.0"
