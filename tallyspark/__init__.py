"""tallyspark: a Spark-native sales and distribution warehouse.

Files land in an append-only, audited raw layer; typed and deduplicated
silver tables are built from it; a gold star schema (calendar, slowly
changing dimensions, facts) and marts sit on top.  Every step is a
``DataFrame -> DataFrame`` function, so the same code runs as one Catalyst
plan or is materialized layer by layer.
"""

__version__ = "0.1.0"
