"""End-to-end jobs. Each reads its input tables from a folder and returns a DataFrame.

Jobs that write (loads, archives, layouts) write under a fresh folder inside the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
