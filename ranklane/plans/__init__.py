"""Jobs: each reads the stored tables under a root folder, runs one
operator chain and returns the resulting DataFrame. Every job has the
signature ``job(spark, root)`` with the library defaults; the operators they
call take their parameters explicitly."""
