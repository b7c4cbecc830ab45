"""tidewater: Spark jobs for a small retail, rental, food and flower data platform.

The package is organised by role:

* ``sources``   – scans, bulk loads, paged feeds, catalog and file sinks
* ``functions`` – column expressions (names, keys, URLs, safe math, text)
* ``operators`` – reusable DataFrame operators (ranking, reshaping, sampling,
  feature engineering, data-quality checks, model training)
* ``plans``     – the domain jobs built from them (rental reports, retail lake,
  food statistics, flower features and models, text corpus statistics)
* ``streaming`` – Structured Streaming loaders
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
