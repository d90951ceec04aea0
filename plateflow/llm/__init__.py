"""Jobs that turn a crawl of documents into training data for a language model.

Deduplication, quality and privacy filters, corpus statistics, source mixing
and sequence packing. Nothing else in the library depends on this package.
"""
