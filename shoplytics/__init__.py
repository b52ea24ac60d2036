"""E-commerce analytics on PySpark.

The library turns a shop's clickstream, stored product-page fetches, an IP place lookup and a
currency-rate table into a sales star schema in US dollars with revenue, order, product and
location reports, and runs the crawl bookkeeping and document export around it. Every operator
is a plain function from DataFrames to a DataFrame; only ``shoplytics.sources`` touches storage.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
