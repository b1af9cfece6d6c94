"""Daily Apache Spark ETL for transactions and clickstream data: validate, clean, convert to USD and publish."""
