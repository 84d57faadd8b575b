"""Test the CLI's Spark session in a subprocess."""

import subprocess
import sys

SCRIPT = """
from postflow.session import open_session

settings = {"spark.master": "local[1]", "spark.ui.enabled": "false"}
try:
    with open_session("postflow-test", settings=settings) as spark:
        level = spark._jvm.org.apache.logging.log4j.LogManager.getRootLogger().getLevel()
        print(spark.sparkContext.appName, level, spark.conf.get("spark.sql.session.timeZone"))
        context = spark.sparkContext._jsc.sc()
        raise OSError("the job failed")
finally:
    print("stopped:", context.isStopped())
"""


def test_session_is_configured_and_stops_on_error(pytestconfig):
    command = [sys.executable, "-c", SCRIPT]
    result = subprocess.run(
        command, cwd=pytestconfig.rootpath, capture_output=True, text=True, timeout=300
    )
    assert result.stdout.splitlines() == ["postflow-test WARN UTC", "stopped: True"]
    assert result.returncode == 1 and "OSError: the job failed" in result.stderr
