"""billshift: subscriber and billing data migration on Spark.

Reads the tables and landed text files of an ISP billing system, reduces them
to one account row per login, cleans dates, money, IP and MAC addresses and
legacy encodings, and writes import files or target tables.
"""

__version__ = "0.1.0"
