"""Smart-meter ingestion, reporting and demand forecasting on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models``
trainable models, ``sources`` readers and writers, ``streaming`` the streaming jobs, and ``plans``
the runnable jobs that compose them. Importing the package does not start a Spark session.
"""
