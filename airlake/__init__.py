"""Airport operations analytics on Spark.

Flight status, schedule, city code, weather and parking feeds become typed
tables, and analytics relate flight delays to the weather. See the README for
the jobs and how to run them.
"""
