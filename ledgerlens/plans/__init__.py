"""End-to-end jobs over a folder of tables.

Each job takes ``(spark, folder)``, reads the tables it needs from ``folder`` and
returns a DataFrame (or writes its output, for the export jobs). SQL constants beside
a job state the same result in plain SQL over tables registered under their names.
"""
