"""Reports and analyses.

Each is a DataFrame transformation, followed by the query that runs it on a folder of feeds. The
transformations can also be applied to the stored tables of a data mart.
"""
