"""Named queries: each takes a SparkSession and the folder of landed tables and returns a DataFrame.

They wire the landed tables to the operators; no query reads the clock, the network or a
fixed local folder.
"""
