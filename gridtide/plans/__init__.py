"""Predefined queries over a landing folder, each a function of ``(spark, data_dir)``.

A plan that runs a job does so in a new warehouse in the shared folder and returns the result, so
plans are safe to run on any data. Most have an independent reference query in ``sql/``, against
which the tests compare them.
"""
