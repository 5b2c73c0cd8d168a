"""ordermart: order analytics for a multi-seller marketplace, built on Spark.

Raw marketplace exports are landed as stamped bronze tables, cleaned and joined
into an order-line fact table (silver), summarised into customer, category and
seller marts (gold), and served as headline reports, CSV exports and a family of
analytical, data-quality, change-feed, streaming and model jobs.

Every transformation is a function from DataFrames to a DataFrame; reading and
writing happen only at the edges (``ordermart.sources`` and ``ordermart.plans``).
``ordermart.jobs`` binds each job to a folder of raw tables.
"""

__all__ = ["jobs"]
