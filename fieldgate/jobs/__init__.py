"""Ready-made jobs over person-intake tables.

Each job takes (spark, root), where root is a folder of Parquet tables
(`<root>/<table>.parquet`), and returns a DataFrame.  Jobs that deliver data
write below a fresh folder of the session's shared workspace.
"""
