"""starmart: a retail sales star-schema warehouse built on Spark.

The package loads raw retail feeds under strict schemas, builds a star schema
(six sourced dimensions with surrogate keys and an Unknown member, a generated
holiday and fiscal calendar, two yearly target facts and the sales fact),
checks its integrity and answers sales, margin, target and bonus questions
over it. Every step is a DataFrame function, so Catalyst plans and Spark
distributes the work.

Layout:

* ``sources``    reading and loading the staging feeds (Parquet or CSV)
* ``functions``  column expressions: sale date parsing, calendar attributes,
                 name normalisation, exact money sums
* ``operators``  reusable warehouse operators: surrogate keys, Unknown
                 members, key lookups, data-quality checks, deduplication
* ``plans``      the dimension, calendar and fact builds, the warehouse that
                 writes them, and the reports
* ``streaming``  incremental file loads and streaming fact maintenance
"""

__version__ = "0.1.0"
