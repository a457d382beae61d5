"""Jobs over a folder of stored tables: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads the tables it needs, composes the operators and returns one
lazily planned DataFrame (streaming jobs first run their stream to the end).
"""
