"""Spark-native warehouse for urban mobility feeds.

Raw taxi, bike-share, station and weather feeds for Washington DC and New
York are landed as CSV, staged with lineage, deduplicated, conformed to one
schema and loaded into a date-partitioned star schema: date, hour, city and a
type-2 station dimension, plus taxi, taxi-location, bike and weather facts.
Every transform is a DataFrame plan; Catalyst and adaptive execution pick the
physical strategy.
"""
