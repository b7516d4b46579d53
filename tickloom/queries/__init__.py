"""Built-in queries that take ``(spark, data_dir)``, where ``data_dir`` contains the six input tables.

Queries are grouped into one package per subject area. Each package also contains ``<query>.sql`` reference
implementations in DuckDB SQL, written for clarity rather than scale. The tests compare the two results.
"""
