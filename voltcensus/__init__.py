"""voltcensus: batch and streaming analytics for electric-vehicle registrations on Spark.

Loads delivered CSV files into a typed Parquet table (binding each file by its
own header, turning empty fields into NULL and unparseable integers into NULL,
all or nothing), reconciles the table with its sources, and computes the
registration reports: cars per city, the most popular vehicles, the most
popular vehicle per postal code and cars per model year, written as Parquet.
"""

__version__ = "0.1.0"
