"""Rating prediction and recommendation on Spark.

``plans`` and ``streaming`` contain the jobs, which take a session and a data directory. Jobs are composed
of the DataFrame transformations in ``operators`` and ``models``.
"""

__version__ = "0.1.0"
