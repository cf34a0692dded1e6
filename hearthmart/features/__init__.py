"""``pyspark.ml`` stages that convert raw columns into numeric features.

Estimators fit all their columns in a fixed number of scans. Fitted stages replace columns in
place, run in the JVM, and apply to new rows without refitting.
"""
