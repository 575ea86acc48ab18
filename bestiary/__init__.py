"""Build, validate, update and query a catalogue of game creatures with Spark.

Every job is a function ``job(spark, folder, ...) -> DataFrame``; ``bestiary.jobs`` lists them.
"""
