"""salesmart: a Spark-native retail sales warehouse.

It reads flat CSV sales feeds, screens and cleans them, loads a snowflake
schema of seven dimensions and one sales fact with deterministic surrogate
keys, data-quality checks and repeatable incremental loads, and answers
sales reports over the result.
"""
