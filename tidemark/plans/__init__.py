"""The jobs: click attribution, web-hit processing, word counts, and the
single-feed click and impression queries. Each job function takes the Spark
session and the folder holding the stored tables and returns a DataFrame."""
