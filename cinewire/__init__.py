"""cinewire: news ingestion and ratings analytics as Spark DataFrame jobs.

Two families of jobs live here:

* ratings analytics over a users / ratings / movies star (demographic
  summaries, top-rated titles, top genre per audience group, title-to-title
  rating correlation), plus the loaders for the zipped exports the ratings
  arrive in;
* news ingestion over a crawl of HTTP responses and a feed of scraped
  article records (link extraction, article extraction, white-space
  cleaning, fingerprint deduplication, placeholder scoring and an
  insert-if-absent load into a scores table), in batch and as Structured
  Streaming jobs.

Every job is a function from DataFrames (or table paths) to a DataFrame, so
Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
