"""End-to-end jobs over a folder of stored tables.

Every job takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame; nothing is collected unless a job
says so.
"""
