"""Jobs over stored tables.

Each job takes a SparkSession and the folder holding the tables, reads only
the columns it needs, and returns a lazy DataFrame.
"""
