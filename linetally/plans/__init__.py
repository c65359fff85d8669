"""End-to-end jobs over a folder of landing tables.

Every public function takes ``(spark, tables_dir)`` (plus optional output
folders and parameters), reads the landing tables it needs from
``tables_dir`` and returns its result as a DataFrame.  Jobs that publish
text files write them to ``out_dir`` (a new folder; by default a unique one
under the session's checkpoint folder) and return the stored result.
"""
