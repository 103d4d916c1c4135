"""tabforge: Spark-native preparation, modelling and evaluation of tabular and text data.

Layout
------
- ``sources``   declared table schemas, readers, writers and durable stores (models, trial logs,
                encoding caches).
- ``functions`` column-expression helpers: seeded hashing, safe arithmetic, small dense algebra
                over aggregated statistics.
- ``operators`` reusable DataFrame -> DataFrame operators and fitted transforms: profiling,
                cleaning, imputation, encoding, selection, splitting, neighbours, resampling,
                models, metrics, trial analytics and text.
- ``plans``     end-to-end jobs over the loan, policy, transfer, car, survey, review and trial
                tables; every job takes ``(spark, data_dir)`` and returns a DataFrame.
- ``streaming`` Structured Streaming jobs over transfers: de-duplicated ingest, hourly totals and
                online scoring, all exactly-once across restarts.
"""

__version__ = "0.1.0"
