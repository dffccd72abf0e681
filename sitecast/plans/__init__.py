"""Ready-to-run jobs: each function takes a SparkSession and the folder holding the
input tables, and returns the result as a DataFrame. Jobs that publish tables
write them under the shared folder named by spark.checkpoint.dir."""
