"""Named jobs: each reads the tables under a folder and returns one DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
describe the standard analysis of the app's log (the report day, the
experiment week and so on); pass other values to run it on another span.
"""
