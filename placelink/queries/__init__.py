"""Built-in queries over a folder of Parquet inputs. Each is a function taking ``(spark, folder)``.

Queries that write tables use a new warehouse under the shared checkpoint folder, so they can
run at any time without modifying existing data.
"""
