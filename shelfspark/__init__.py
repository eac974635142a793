"""shelfspark: product and review data work for an online mall, on Spark.

Captured pages in, clean typed tables out: plan the pages a refresh needs,
extract products and reviews from stored HTML, normalise and classify them,
set bad records aside with a reason, and merge the results into keyed tables.
"""

__version__ = "0.1.0"
