"""Simulate executor loss."""

import threading
from contextlib import contextmanager


@contextmanager
def losing_executors(spark):
    """Simulate losing all executors by repeatedly dropping shuffle output and cached blocks.

    The interval between failures grows exponentially so that every job eventually finishes.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event, failures = threading.Event(), []

    def inject_failures():
        while not stop_event.wait(0.1 * 1.25 ** len(failures)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().removeRdd(rdd_id)
            failures.append(True)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert failures
