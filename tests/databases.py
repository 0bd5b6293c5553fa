"""Embedded in-memory Derby database for JDBC tests."""

from uuid import uuid4

from pyspark.sql import functions as F


def load_changes(changes_df):
    """Write coverage changes to the ``changes`` table and return the JDBC connection options."""
    jdbc_options = {"url": f"jdbc:derby:memory:test{uuid4().hex};create=true"}
    # Compensate for Spark's JDBC writer shifting timezone-naive timestamps from UTC to JVM time.
    jvm_tz = changes_df.sparkSession._jvm.java.util.TimeZone.getDefault().getID()
    df = changes_df.withColumn(
        "datime", F.convert_timezone(F.lit(jvm_tz), F.lit("UTC"), "datime")
    )
    df.toDF(*map(str.upper, df.columns)).write.jdbc(jdbc_options["url"], "changes")
    return jdbc_options
