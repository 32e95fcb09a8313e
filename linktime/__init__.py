"""Road travel-time analytics and models on Apache Spark.

``functions`` holds column expressions, ``sources`` handles I/O, ``operators`` and ``network``
transform DataFrames, ``learning`` fits models, ``plans`` and ``streaming`` are the end-to-end jobs,
and ``queries`` runs each of them on a directory of tables.
"""

__version__ = "0.1.0"
