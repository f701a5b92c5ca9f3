"""End-to-end jobs.  Each ``*_query(spark, base, ...)`` reads the delivered tables under ``base``."""
