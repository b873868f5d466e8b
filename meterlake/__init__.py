"""meterlake: a Spark-native lakehouse for monthly taxi-trip deliveries.

Loads each delivered monthly file once into a raw (bronze) layer with lineage,
cleans and enriches it into silver, aggregates gold tables, publishes report
views with data tests, and keeps a load ledger for history and as-of reads.
"""
